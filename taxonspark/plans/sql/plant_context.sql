-- Context lines per distinct species: its fields, then the latest record's stage and notes when present.
WITH sp AS (SELECT DISTINCT id, genus_id, specific_epithet, authority FROM species),
latest AS (
    SELECT species_id, growth_stage, notes FROM (
        SELECT *, row_number() OVER (
            PARTITION BY species_id
            ORDER BY recorded_at DESC, id DESC NULLS LAST, notes DESC NULLS LAST, growth_stage DESC NULLS LAST
        ) AS rn
        FROM cultivation_records WHERE species_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT sp.id AS species_id,
       ['Species: ' || coalesce(sp.specific_epithet, ''), 'Authority: ' || coalesce(sp.authority, ''),
        'Genus: ' || coalesce(sp.genus_id, '')]
       || CASE WHEN l.growth_stage IS NOT NULL THEN ['Current stage: ' || l.growth_stage] ELSE [] END
       || CASE WHEN l.notes IS NOT NULL THEN ['Notes: ' || l.notes] ELSE [] END AS lines
FROM sp LEFT JOIN latest l ON l.species_id = sp.id

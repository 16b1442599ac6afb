-- Each species' latest record: greatest recorded_at, then id, notes and growth_stage, nulls lowest.
SELECT species_id, id AS record_id, growth_stage, notes, recorded_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY species_id
        ORDER BY recorded_at DESC, id DESC NULLS LAST, notes DESC NULLS LAST, growth_stage DESC NULLS LAST
    ) AS rn
    FROM cultivation_records WHERE species_id IS NOT NULL
) WHERE rn = 1

-- Care advice per context request from the keyword rules over its plant's chosen context lines.
WITH sp AS (SELECT DISTINCT * FROM species),
latest AS (
    SELECT species_id, growth_stage, notes FROM (
        SELECT *, row_number() OVER (
            PARTITION BY species_id
            ORDER BY recorded_at DESC, id DESC NULLS LAST, notes DESC NULLS LAST, growth_stage DESC NULLS LAST
        ) AS rn
        FROM cultivation_records WHERE species_id IS NOT NULL
    ) WHERE rn = 1
),
lines AS (
    SELECT r.request_id,
           CASE WHEN r.include_species_data THEN
               ['Species: ' || coalesce(sp.specific_epithet, ''), 'Authority: ' || coalesce(sp.authority, ''),
                'Genus: ' || coalesce(sp.genus_id, '')] ELSE [] END
           || CASE WHEN r.include_cultivation_history AND l.growth_stage IS NOT NULL
                   THEN ['Current stage: ' || l.growth_stage] ELSE [] END
           || CASE WHEN r.include_cultivation_history AND l.notes IS NOT NULL
                   THEN ['Notes: ' || l.notes] ELSE [] END AS chosen
    FROM context_requests r JOIN sp ON sp.id = r.plant_id LEFT JOIN latest l ON l.species_id = sp.id
),
text AS (
    SELECT r.request_id, coalesce(string_agg(array_to_string(l.chosen, chr(10)), chr(10)), '') AS t
    FROM context_requests r LEFT JOIN lines l ON l.request_id = r.request_id
    GROUP BY r.request_id
),
a AS (
    SELECT request_id, list_filter([
        CASE WHEN contains(t, 'nutrient') AND contains(t, 'deficiency') THEN 'Consider adjusting nutrient levels' END,
        CASE WHEN contains(t, 'water') AND (contains(t, 'over') OR contains(t, 'under')) THEN 'Review watering schedule' END,
        CASE WHEN contains(t, 'light') AND contains(t, 'stress') THEN 'Adjust lighting conditions' END,
        CASE WHEN contains(t, 'pH') THEN 'Check and adjust soil/water pH levels' END,
        CASE WHEN contains(t, 'harvest') AND contains(t, 'ready') THEN 'Consider harvest timing evaluation' END
    ], lambda x: x IS NOT NULL) AS fired
    FROM text
)
SELECT request_id,
       CASE WHEN len(fired) > 0 THEN fired ELSE ['Review cultivation data and environmental conditions'] END
       AS recommendations
FROM a

-- Care advice per distinct (record id, notes) from case-sensitive keyword rules, with the fallback when none fires.
WITH n AS (SELECT DISTINCT id, notes FROM cultivation_records WHERE notes IS NOT NULL),
a AS (
    SELECT id, notes, list_filter([
        CASE WHEN contains(notes, 'nutrient') AND contains(notes, 'deficiency') THEN 'Consider adjusting nutrient levels' END,
        CASE WHEN contains(notes, 'water') AND (contains(notes, 'over') OR contains(notes, 'under')) THEN 'Review watering schedule' END,
        CASE WHEN contains(notes, 'light') AND contains(notes, 'stress') THEN 'Adjust lighting conditions' END,
        CASE WHEN contains(notes, 'pH') THEN 'Check and adjust soil/water pH levels' END,
        CASE WHEN contains(notes, 'harvest') AND contains(notes, 'ready') THEN 'Consider harvest timing evaluation' END
    ], lambda x: x IS NOT NULL) AS fired
    FROM n
)
SELECT id AS record_id, notes,
       CASE WHEN len(fired) > 0 THEN fired ELSE ['Review cultivation data and environmental conditions'] END AS advice
FROM a

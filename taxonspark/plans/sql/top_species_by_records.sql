-- The 20 species ids with most cultivation records, ties by id, flagged when a species row has the id.
WITH c AS (
    SELECT species_id, count(*) AS records FROM cultivation_records WHERE species_id IS NOT NULL GROUP BY species_id
),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY records DESC, species_id) AS INTEGER) AS rank, species_id, records FROM c
)
SELECT rank, species_id, records, species_id IN (SELECT id FROM species WHERE id IS NOT NULL) AS known
FROM r WHERE rank <= 20

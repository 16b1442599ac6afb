-- Per (species, location): distinct specimens and collectors, first and last readable yyyy-mm-dd date.
WITH s AS (
    SELECT species_id, location, id, collector,
           CASE WHEN regexp_matches(trim(collection_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(trim(collection_date), 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM specimens WHERE species_id IS NOT NULL
)
SELECT species_id, location, count(DISTINCT id) AS specimens, count(DISTINCT collector) AS collectors,
       min(d) AS first_date, max(d) AS last_date
FROM s GROUP BY species_id, location

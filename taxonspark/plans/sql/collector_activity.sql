-- Per collector: distinct specimens, species and locations, first and last readable yyyy-mm-dd date.
WITH s AS (
    SELECT collector, id, species_id, location,
           CASE WHEN regexp_matches(trim(collection_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(trim(collection_date), 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM specimens WHERE collector IS NOT NULL
)
SELECT collector, count(DISTINCT id) AS specimens, count(DISTINCT species_id) AS species,
       count(DISTINCT location) AS locations, min(d) AS first_date, max(d) AS last_date
FROM s GROUP BY collector

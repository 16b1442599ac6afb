-- Distinct specimens per family and decade of the readable collection date (null decade when unreadable).
WITH s AS (
    SELECT id, species_id,
           CASE WHEN regexp_matches(trim(collection_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(trim(collection_date), 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM specimens
)
SELECT f.id AS family_id, CAST(floor(year(s.d) / 10) * 10 AS INTEGER) AS decade, count(DISTINCT s.id) AS specimens
FROM s JOIN species sp ON s.species_id = sp.id JOIN genera g ON sp.genus_id = g.id JOIN families f ON g.family_id = f.id
GROUP BY 1, 2

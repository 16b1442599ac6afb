-- Rows and distinct non-null ids per rank.
SELECT 'family' AS rank, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM families
UNION ALL SELECT 'genus', count(*), count(DISTINCT id) FROM genera
UNION ALL SELECT 'species', count(*), count(DISTINCT id) FROM species

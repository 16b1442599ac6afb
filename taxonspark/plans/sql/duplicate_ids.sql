-- Ids held by two or more rows of a domain table, with the number of rows and of distinct row versions.
SELECT 'families' AS table_name, id, count(*) AS rows, count(DISTINCT t) AS versions
FROM families AS t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'genera', id, count(*), count(DISTINCT t) FROM genera AS t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'species', id, count(*), count(DISTINCT t) FROM species AS t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'specimens', id, count(*), count(DISTINCT t) FROM specimens AS t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'environments', id, count(*), count(DISTINCT t) FROM environments AS t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'cultivation_records', id, count(*), count(DISTINCT t)
FROM cultivation_records AS t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1

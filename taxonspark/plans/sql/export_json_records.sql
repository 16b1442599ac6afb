-- Rows written per domain table when exporting each as JSON lines.
SELECT 'families' AS table_name, count(*) AS rows_written FROM families
UNION ALL SELECT 'genera', count(*) FROM genera
UNION ALL SELECT 'species', count(*) FROM species
UNION ALL SELECT 'specimens', count(*) FROM specimens
UNION ALL SELECT 'environments', count(*) FROM environments
UNION ALL SELECT 'cultivation_records', count(*) FROM cultivation_records

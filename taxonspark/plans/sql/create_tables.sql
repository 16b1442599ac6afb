-- Row counts of the six domain tables once every absent table exists (present tables unchanged).
SELECT 'families' AS table_name, count(*) AS row_count FROM families
UNION ALL SELECT 'genera', count(*) FROM genera
UNION ALL SELECT 'species', count(*) FROM species
UNION ALL SELECT 'specimens', count(*) FROM specimens
UNION ALL SELECT 'environments', count(*) FROM environments
UNION ALL SELECT 'cultivation_records', count(*) FROM cultivation_records

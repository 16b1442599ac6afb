-- Rows and rows with a null first column for each of the nine tables.
SELECT 'families' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_id_rows FROM families
UNION ALL SELECT 'genera', count(*), count(*) FILTER (WHERE id IS NULL) FROM genera
UNION ALL SELECT 'species', count(*), count(*) FILTER (WHERE id IS NULL) FROM species
UNION ALL SELECT 'specimens', count(*), count(*) FILTER (WHERE id IS NULL) FROM specimens
UNION ALL SELECT 'environments', count(*), count(*) FILTER (WHERE id IS NULL) FROM environments
UNION ALL SELECT 'cultivation_records', count(*), count(*) FILTER (WHERE id IS NULL) FROM cultivation_records
UNION ALL SELECT 'taxon_changes', count(*), count(*) FILTER (WHERE seq IS NULL) FROM taxon_changes
UNION ALL SELECT 'conservation_assessments', count(*), count(*) FILTER (WHERE seq IS NULL) FROM conservation_assessments
UNION ALL SELECT 'context_requests', count(*), count(*) FILTER (WHERE request_id IS NULL) FROM context_requests

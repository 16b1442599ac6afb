-- Distinct non-null id values that are not UUIDs in any accepted spelling, per table and column, with row counts.
-- A value is valid when, trimmed, lower-cased and stripped of braces and a leading urn:uuid:, it is 32 hex digits
-- or 8-4-4-4-12 hex.
WITH v AS (
    SELECT 'families' AS table_name, 'id' AS "column", id AS value FROM families
    UNION ALL SELECT 'genera', 'id', id FROM genera
    UNION ALL SELECT 'genera', 'family_id', family_id FROM genera
    UNION ALL SELECT 'species', 'id', id FROM species
    UNION ALL SELECT 'species', 'genus_id', genus_id FROM species
    UNION ALL SELECT 'specimens', 'id', id FROM specimens
    UNION ALL SELECT 'specimens', 'species_id', species_id FROM specimens
    UNION ALL SELECT 'environments', 'id', id FROM environments
    UNION ALL SELECT 'cultivation_records', 'id', id FROM cultivation_records
    UNION ALL SELECT 'cultivation_records', 'species_id', species_id FROM cultivation_records
    UNION ALL SELECT 'cultivation_records', 'environment_id', environment_id FROM cultivation_records
    UNION ALL SELECT 'taxon_changes', 'id', id FROM taxon_changes
    UNION ALL SELECT 'taxon_changes', 'parent_id', parent_id FROM taxon_changes
)
SELECT table_name, "column", value, count(*) AS rows FROM v
WHERE value IS NOT NULL
  AND NOT regexp_full_match(
      regexp_replace(regexp_replace(lower(trim(value)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'),
      '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
GROUP BY 1, 2, 3

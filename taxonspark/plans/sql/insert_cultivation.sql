-- Outcome counts of a checked insert of distinct environment readings, then of distinct cultivation records.
-- Readings: missing_required, invalid_id, duplicate_id, inserted. Records: missing_required, invalid_id, invalid_stage,
-- missing_parent (environment id present but not an inserted reading), duplicate_id, inserted. s_* hold ids trimmed,
-- lower-cased and stripped of braces and a leading urn:uuid:; c_* the canonical id when valid.
WITH env AS (
    SELECT *, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id
          FROM environments)
),
env1 AS (
    SELECT *, CASE WHEN id IS NULL OR recorded_at IS NULL THEN 'missing_required' WHEN c_id IS NULL THEN 'invalid_id' END AS o
    FROM env
),
env2 AS (
    SELECT c_id, CASE WHEN o IS NOT NULL THEN o
                      WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                      ELSE 'inserted' END AS outcome
    FROM env1
),
rec AS (
    SELECT *, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id,
              regexp_full_match(s_sp, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS sp_ok,
              CASE WHEN regexp_full_match(s_env, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s_env, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_env
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id,
                 regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_sp,
                 regexp_replace(regexp_replace(lower(trim(environment_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_env
          FROM cultivation_records)
),
rec1 AS (
    SELECT *, CASE WHEN id IS NULL OR species_id IS NULL OR growth_stage IS NULL OR photos IS NULL
                        OR recorded_at IS NULL OR cultivator IS NULL THEN 'missing_required'
                   WHEN c_id IS NULL OR NOT sp_ok OR (environment_id IS NOT NULL AND c_env IS NULL) THEN 'invalid_id'
                   WHEN growth_stage NOT IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest',
                                             'Drying', 'Curing') THEN 'invalid_stage'
                   WHEN environment_id IS NOT NULL
                        AND c_env NOT IN (SELECT c_id FROM env2 WHERE outcome = 'inserted') THEN 'missing_parent'
              END AS o
    FROM rec
),
rec2 AS (
    SELECT CASE WHEN o IS NOT NULL THEN o
                WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                ELSE 'inserted' END AS outcome
    FROM rec1
)
SELECT 'environments' AS table_name, outcome, count(*) AS rows FROM env2 GROUP BY outcome
UNION ALL SELECT 'cultivation_records', outcome, count(*) FROM rec2 GROUP BY outcome

-- Final outcome counts of validating streamed cultivation records, over distinct rows whenever they arrive.
-- First that applies: missing_required, invalid_id, invalid_stage, duplicate_id, inserted. s_* hold ids trimmed,
-- lower-cased and stripped of braces and a leading urn:uuid:; c_id the canonical id when valid.
WITH rec AS (
    SELECT *, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id,
              regexp_full_match(s_sp, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS sp_ok,
              regexp_full_match(s_env, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS env_ok
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id,
                 regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_sp,
                 regexp_replace(regexp_replace(lower(trim(environment_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_env
          FROM cultivation_records)
),
rec1 AS (
    SELECT *, CASE WHEN id IS NULL OR species_id IS NULL OR growth_stage IS NULL OR photos IS NULL
                        OR recorded_at IS NULL OR cultivator IS NULL THEN 'missing_required'
                   WHEN c_id IS NULL OR NOT sp_ok OR (environment_id IS NOT NULL AND NOT env_ok) THEN 'invalid_id'
                   WHEN growth_stage NOT IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest',
                                             'Drying', 'Curing') THEN 'invalid_stage'
              END AS o
    FROM rec
)
SELECT outcome, count(*) AS rows FROM (
    SELECT CASE WHEN o IS NOT NULL THEN o
                WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                ELSE 'inserted' END AS outcome
    FROM rec1
) GROUP BY outcome

-- Outcome counts of a checked insert of the distinct specimen rows against the stored species.
-- First that applies: missing_required, invalid_id, duplicate_id (canonical id shared with another surviving row),
-- missing_parent (no species row has the canonical species id), inserted. s_* hold ids trimmed, lower-cased and
-- stripped of braces and a leading urn:uuid:; c_* the canonical id when valid.
WITH b AS (
    SELECT *, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id,
              CASE WHEN regexp_full_match(s_sp, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s_sp, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_sp
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id,
                 regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_sp
          FROM specimens)
),
stored AS (
    SELECT regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS c
    FROM (SELECT regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM species)
    WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
b1 AS (
    SELECT *, CASE WHEN id IS NULL OR species_id IS NULL THEN 'missing_required'
                   WHEN c_id IS NULL OR c_sp IS NULL THEN 'invalid_id' END AS o FROM b
),
b2 AS (
    SELECT CASE WHEN o IS NOT NULL THEN o
                WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                WHEN c_sp NOT IN (SELECT c FROM stored) THEN 'missing_parent'
                ELSE 'inserted' END AS outcome
    FROM b1
)
SELECT outcome, count(*) AS rows FROM b2 GROUP BY outcome

-- Outcome per family update: updates never insert, so an id not stored is not_found.
-- Canonical ids: trimmed, lower-cased, braces and a leading urn:uuid: removed (s_*), then 32 bare hex digits
-- hyphenated; valid when 8-4-4-4-12 hex (c_* hold the canonical id when valid, else null).
WITH b AS (
    SELECT seq, id, parent_id, name, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id, CASE WHEN regexp_full_match(s_p, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_p, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_p FROM (
        SELECT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id, regexp_replace(regexp_replace(lower(trim(parent_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_p
        FROM taxon_changes WHERE rank = 'family' AND op = 'update'
    )
),
stored AS (
    SELECT regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS c FROM (SELECT regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM families)
    WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
)
SELECT seq, CASE WHEN id IS NULL OR name IS NULL THEN 'missing_required'
                 WHEN c_id IS NULL THEN 'invalid_id'
                 WHEN c_id NOT IN (SELECT c FROM stored) THEN 'not_found'
                 ELSE 'updated' END AS outcome
FROM b

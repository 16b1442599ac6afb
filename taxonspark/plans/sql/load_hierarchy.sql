-- Outcome per insert when loading families, then genera, then species, each rank in seq order and checked
-- against the parent table as extended by the rank loaded before it.
-- Canonical ids: trimmed, lower-cased, braces and a leading urn:uuid: removed (s_*), then 32 bare hex digits
-- hyphenated; valid when 8-4-4-4-12 hex (c_* hold the canonical id when valid, else null).
WITH b AS (
    SELECT seq, rank, id, parent_id, name, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id, CASE WHEN regexp_full_match(s_p, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_p, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_p FROM (
        SELECT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id, regexp_replace(regexp_replace(lower(trim(parent_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_p
        FROM taxon_changes WHERE op = 'insert'
    )
),
fam_stored AS (
    SELECT regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS c FROM (SELECT regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM families)
    WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
fam1 AS (
    SELECT seq, c_id, CASE WHEN id IS NULL OR name IS NULL THEN 'missing_required'
                         WHEN c_id IS NULL THEN 'invalid_id' END AS o FROM b WHERE rank = 'family'
),
fam AS (
    SELECT seq, c_id, o AS outcome FROM fam1 WHERE o IS NOT NULL
    UNION ALL
    SELECT seq, c_id, CASE WHEN c_id IN (SELECT c FROM fam_stored) THEN 'duplicate_id'
                           WHEN row_number() OVER (PARTITION BY c_id ORDER BY seq) > 1 THEN 'duplicate_id'
                           ELSE 'inserted' END
    FROM fam1 WHERE o IS NULL
),
fam_keys AS (
    SELECT c FROM fam_stored UNION SELECT c_id FROM fam WHERE outcome = 'inserted'
),
gen_stored AS (
    SELECT regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS c FROM (SELECT regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM genera)
    WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
gen1 AS (
    SELECT seq, c_id, CASE WHEN id IS NULL OR name IS NULL OR parent_id IS NULL THEN 'missing_required'
                         WHEN c_id IS NULL OR c_p IS NULL THEN 'invalid_id'
                         WHEN c_p NOT IN (SELECT c FROM fam_keys) THEN 'missing_parent' END AS o FROM b WHERE rank = 'genus'
),
gen AS (
    SELECT seq, c_id, o AS outcome FROM gen1 WHERE o IS NOT NULL
    UNION ALL
    SELECT seq, c_id, CASE WHEN c_id IN (SELECT c FROM gen_stored) THEN 'duplicate_id'
                           WHEN row_number() OVER (PARTITION BY c_id ORDER BY seq) > 1 THEN 'duplicate_id'
                           ELSE 'inserted' END
    FROM gen1 WHERE o IS NULL
),
gen_keys AS (
    SELECT c FROM gen_stored UNION SELECT c_id FROM gen WHERE outcome = 'inserted'
),
spe_stored AS (
    SELECT regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS c FROM (SELECT regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM species)
    WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
spe1 AS (
    SELECT seq, c_id, CASE WHEN id IS NULL OR name IS NULL OR parent_id IS NULL THEN 'missing_required'
                         WHEN c_id IS NULL OR c_p IS NULL THEN 'invalid_id'
                         WHEN c_p NOT IN (SELECT c FROM gen_keys) THEN 'missing_parent' END AS o FROM b WHERE rank = 'species'
),
spe AS (
    SELECT seq, c_id, o AS outcome FROM spe1 WHERE o IS NOT NULL
    UNION ALL
    SELECT seq, c_id, CASE WHEN c_id IN (SELECT c FROM spe_stored) THEN 'duplicate_id'
                           WHEN row_number() OVER (PARTITION BY c_id ORDER BY seq) > 1 THEN 'duplicate_id'
                           ELSE 'inserted' END
    FROM spe1 WHERE o IS NULL
),
spe_keys AS (
    SELECT c FROM spe_stored UNION SELECT c_id FROM spe WHERE outcome = 'inserted'
)
SELECT seq, outcome FROM fam UNION ALL SELECT seq, outcome FROM gen UNION ALL SELECT seq, outcome FROM spe

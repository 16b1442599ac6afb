-- Distinct (table, id as stored) removed when each delete target goes with everything below it, down to
-- specimens and cultivation records, following canonical parent ids.
-- Canonical ids: trimmed, lower-cased, braces and a leading urn:uuid: removed (s_*), then 32 bare hex digits
-- hyphenated; valid when 8-4-4-4-12 hex (c_* hold the canonical id when valid, else null).
WITH targets AS (
    SELECT rank, regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS c FROM (
        SELECT rank, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM taxon_changes WHERE op = 'delete'
    ) WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
fam_rm AS (
    SELECT * FROM (SELECT id, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id FROM (SELECT id, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id FROM families))
    WHERE c_id IN (SELECT c FROM targets WHERE rank = 'family')
),
gen_rm AS (
    SELECT * FROM (SELECT id, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id, CASE WHEN regexp_full_match(s_p, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_p, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_p FROM (SELECT id, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id, regexp_replace(regexp_replace(lower(trim(family_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_p FROM genera))
    WHERE c_id IN (SELECT c FROM targets WHERE rank = 'genus')
       OR c_p IN (SELECT c_id FROM fam_rm WHERE c_id IS NOT NULL)
),
spe_rm AS (
    SELECT * FROM (SELECT id, CASE WHEN regexp_full_match(s_id, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_id, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id, CASE WHEN regexp_full_match(s_p, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(s_p, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_p FROM (SELECT id, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_id, regexp_replace(regexp_replace(lower(trim(genus_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s_p FROM species))
    WHERE c_id IN (SELECT c FROM targets WHERE rank = 'species')
       OR c_p IN (SELECT c_id FROM gen_rm WHERE c_id IS NOT NULL)
),
spc_rm AS (
    SELECT id FROM (SELECT id, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_p FROM specimens)
    WHERE c_p IN (SELECT c_id FROM spe_rm WHERE c_id IS NOT NULL)
),
rec_rm AS (
    SELECT id FROM (SELECT id, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_p FROM cultivation_records)
    WHERE c_p IN (SELECT c_id FROM spe_rm WHERE c_id IS NOT NULL)
)
SELECT DISTINCT table_name, id FROM (
    SELECT 'families' AS table_name, id FROM fam_rm
    UNION ALL SELECT 'genera', id FROM gen_rm
    UNION ALL SELECT 'species', id FROM spe_rm
    UNION ALL SELECT 'specimens', id FROM spc_rm
    UNION ALL SELECT 'cultivation_records', id FROM rec_rm
) WHERE id IS NOT NULL

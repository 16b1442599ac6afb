-- Outcome counts of validating the distinct rows of families, genera, species and specimens, top-down.
-- Per distinct row, first that applies: missing_required, invalid_id, duplicate_id (canonical id shared with another
-- surviving row), missing_parent (canonical parent id not an accepted parent), accepted. s_* columns hold ids trimmed,
-- lower-cased and stripped of braces and a leading urn:uuid:; c_* the canonical id when valid.
WITH fam AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM families)
),
fam1 AS (
    SELECT *, CASE WHEN id IS NULL OR name IS NULL THEN 'missing_required' WHEN c_id IS NULL THEN 'invalid_id' END AS o FROM fam
),
fam2 AS (
    SELECT *, CASE WHEN o IS NOT NULL THEN o
                   WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                   ELSE 'accepted' END AS outcome
    FROM fam1
),
gen AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id,
              CASE WHEN regexp_full_match(sp, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(sp, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_parent
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s,
                 regexp_replace(regexp_replace(lower(trim(family_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS sp
          FROM genera)
),
gen1 AS (
    SELECT *, CASE WHEN id IS NULL OR family_id IS NULL OR name IS NULL THEN 'missing_required'
                   WHEN c_id IS NULL OR c_parent IS NULL THEN 'invalid_id' END AS o FROM gen
),
gen2 AS (
    SELECT *, CASE WHEN o IS NOT NULL THEN o
                   WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                   WHEN c_parent NOT IN (SELECT c_id FROM fam2 WHERE outcome = 'accepted') THEN 'missing_parent'
                   ELSE 'accepted' END AS outcome
    FROM gen1
),
spe AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id,
              CASE WHEN regexp_full_match(sp, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(sp, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_parent
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s,
                 regexp_replace(regexp_replace(lower(trim(genus_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS sp
          FROM species)
),
spe1 AS (
    SELECT *, CASE WHEN id IS NULL OR genus_id IS NULL OR specific_epithet IS NULL THEN 'missing_required'
                   WHEN c_id IS NULL OR c_parent IS NULL THEN 'invalid_id' END AS o FROM spe
),
spe2 AS (
    SELECT *, CASE WHEN o IS NOT NULL THEN o
                   WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                   WHEN c_parent NOT IN (SELECT c_id FROM gen2 WHERE outcome = 'accepted') THEN 'missing_parent'
                   ELSE 'accepted' END AS outcome
    FROM spe1
),
spc AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_id,
              CASE WHEN regexp_full_match(sp, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN regexp_replace(replace(sp, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS c_parent
    FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s,
                 regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS sp
          FROM specimens)
),
spc1 AS (
    SELECT *, CASE WHEN id IS NULL OR species_id IS NULL THEN 'missing_required'
                   WHEN c_id IS NULL OR c_parent IS NULL THEN 'invalid_id' END AS o FROM spc
),
spc2 AS (
    SELECT *, CASE WHEN o IS NOT NULL THEN o
                   WHEN count(*) FILTER (WHERE o IS NULL) OVER (PARTITION BY c_id) > 1 THEN 'duplicate_id'
                   WHEN c_parent NOT IN (SELECT c_id FROM spe2 WHERE outcome = 'accepted') THEN 'missing_parent'
                   ELSE 'accepted' END AS outcome
    FROM spc1
)
SELECT 'families' AS table_name, outcome, count(*) AS rows FROM fam2 GROUP BY outcome
UNION ALL SELECT 'genera', outcome, count(*) FROM gen2 GROUP BY outcome
UNION ALL SELECT 'species', outcome, count(*) FROM spe2 GROUP BY outcome
UNION ALL SELECT 'specimens', outcome, count(*) FROM spc2 GROUP BY outcome

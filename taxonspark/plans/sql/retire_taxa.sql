-- Taxa named by delete changes, with all below them, deleted species first; has_children if a remaining row refers to them.
-- ids maps every stored spelling to its canonical id, and leaves out malformed ones.
WITH spellings AS (
    SELECT id AS t FROM taxon_changes UNION SELECT id FROM families UNION SELECT id FROM genera UNION SELECT family_id FROM genera
    UNION SELECT id FROM species UNION SELECT genus_id FROM species
    UNION SELECT species_id FROM specimens UNION SELECT species_id FROM cultivation_records
),
ids AS (
    SELECT t, regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS c
    FROM (SELECT t, regexp_replace(regexp_replace(lower(trim(t)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM spellings)
    WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
named AS (SELECT DISTINCT rank, c FROM taxon_changes JOIN ids ON id = t WHERE op = 'delete'),
fam AS (SELECT DISTINCT c FROM families JOIN ids ON id = t),
gen AS (SELECT i.c, p.c AS parent FROM genera g LEFT JOIN ids i ON g.id = i.t LEFT JOIN ids p ON g.family_id = p.t),
spe AS (SELECT i.c, p.c AS parent FROM species s LEFT JOIN ids i ON s.id = i.t LEFT JOIN ids p ON s.genus_id = p.t),
fam_asked AS (SELECT c FROM fam WHERE c IN (SELECT c FROM named WHERE rank = 'family')),
gen_asked AS (
    SELECT DISTINCT c FROM gen
    WHERE c IS NOT NULL AND (c IN (SELECT c FROM named WHERE rank = 'genus') OR parent IN (SELECT c FROM fam_asked))
),
spe_asked AS (
    SELECT DISTINCT c FROM spe
    WHERE c IS NOT NULL AND (c IN (SELECT c FROM named WHERE rank = 'species') OR parent IN (SELECT c FROM gen_asked))
),
in_use AS (SELECT c FROM specimens JOIN ids ON species_id = t UNION SELECT c FROM cultivation_records JOIN ids ON species_id = t),
spe_out AS (SELECT c, c IN (SELECT c FROM in_use) AS used FROM spe_asked),
spe_left AS (SELECT parent FROM spe WHERE parent IS NOT NULL AND (c IS NULL OR c NOT IN (SELECT c FROM spe_out WHERE NOT used))),
gen_out AS (SELECT c, c IN (SELECT parent FROM spe_left) AS used FROM gen_asked),
gen_left AS (SELECT parent FROM gen WHERE parent IS NOT NULL AND (c IS NULL OR c NOT IN (SELECT c FROM gen_out WHERE NOT used))),
fam_out AS (SELECT c, c IN (SELECT parent FROM gen_left) AS used FROM fam_asked)
SELECT rank, c AS id, CASE WHEN used THEN 'has_children' ELSE 'deleted' END AS outcome FROM (
    SELECT 'species' AS rank, * FROM spe_out UNION ALL SELECT 'genus', * FROM gen_out UNION ALL SELECT 'family', * FROM fam_out
)

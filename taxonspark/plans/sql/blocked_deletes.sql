-- Delete requests whose canonical id is referred to by children of its rank, with the number of referring rows.
-- Canonical ids: trimmed, lower-cased, braces and a leading urn:uuid: removed (column s), then 32 bare hex
-- digits hyphenated; valid when that is 8-4-4-4-12 hex.
WITH req AS (
    SELECT seq, rank, regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s
    FROM taxon_changes WHERE op = 'delete'
),
kids AS (
    SELECT 'family' AS rank, regexp_replace(regexp_replace(lower(trim(family_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s FROM genera
    UNION ALL SELECT 'genus', regexp_replace(regexp_replace(lower(trim(genus_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') FROM species
    UNION ALL SELECT 'species', regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') FROM specimens
    UNION ALL SELECT 'species', regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') FROM cultivation_records
),
keyed_req AS (
    SELECT seq, rank, regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS cid
    FROM req WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
keyed_kids AS (
    SELECT rank, regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS cid, count(*) AS n
    FROM kids WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
    GROUP BY 1, 2
)
SELECT r.seq, r.rank, k.n AS children FROM keyed_req r JOIN keyed_kids k ON k.rank = r.rank AND k.cid = r.cid

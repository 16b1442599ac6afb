-- Outcome per change when family, genus and species changes apply one at a time in seq order, each seeing
-- the earlier ones. The walk carries the state: stored and inserted family ids, each genus and species id
-- with the canonical parent ids of its rows, and references from rows no change can touch (children with
-- a malformed id, specimens and cultivation records). Canonical ids: trimmed, lower-cased, braces and a
-- leading urn:uuid: removed, 32 bare hex digits hyphenated; valid when 8-4-4-4-12 hex, else null here.
WITH RECURSIVE
changes AS (
    SELECT row_number() OVER (ORDER BY seq) AS i, seq, rank, op, id, parent_id, name,
           CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS k, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(parent_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(parent_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS p
    FROM taxon_changes
    WHERE rank IN ('family', 'genus', 'species') AND op IN ('insert', 'update', 'delete')
),
genus_rows AS (SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS k, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(family_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(family_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS p FROM genera),
species_rows AS (SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS k, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(genus_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(genus_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS p FROM species),
start AS (
    SELECT
        coalesce((SELECT list(DISTINCT k) FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS k FROM families) WHERE k IS NOT NULL),
                 []::VARCHAR[]) AS fam,
        coalesce((SELECT map(list(k), list(ps)) FROM (SELECT k, list(p) AS ps FROM genus_rows WHERE k IS NOT NULL GROUP BY k)),
                 MAP([]::VARCHAR[], []::VARCHAR[][])) AS gen,
        coalesce((SELECT map(list(k), list(ps)) FROM (SELECT k, list(p) AS ps FROM species_rows WHERE k IS NOT NULL GROUP BY k)),
                 MAP([]::VARCHAR[], []::VARCHAR[][])) AS spe
),
fixed AS (
    SELECT
        coalesce((SELECT list(DISTINCT p) FROM genus_rows WHERE k IS NULL AND p IS NOT NULL), []::VARCHAR[]) AS fam_refs,
        coalesce((SELECT list(DISTINCT p) FROM species_rows WHERE k IS NULL AND p IS NOT NULL), []::VARCHAR[]) AS gen_refs,
        coalesce((SELECT list(DISTINCT p) FROM (
            SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END AS p FROM specimens
            UNION ALL SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN regexp_replace(replace(regexp_replace(regexp_replace(lower(trim(species_id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g'), '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') END FROM cultivation_records
        ) WHERE p IS NOT NULL), []::VARCHAR[]) AS spe_refs
),
walk AS (
    SELECT 0::BIGINT AS i, NULL::BIGINT AS seq, NULL::VARCHAR AS outcome, fam, gen, spe FROM start
    UNION ALL
    SELECT z.i, z.seq, z.outcome,
           CASE WHEN z.rank = 'family' AND z.outcome = 'inserted' THEN list_append(z.fam, z.k)
                WHEN z.rank = 'family' AND z.outcome = 'deleted' THEN list_filter(z.fam, lambda f: f != z.k)
                ELSE z.fam END,
           CASE WHEN z.rank = 'genus' AND z.outcome IN ('inserted', 'updated') THEN map_concat(z.gen, MAP([z.k], [[z.p]]))
                WHEN z.rank = 'genus' AND z.outcome = 'deleted'
                    THEN map_from_entries(list_filter(map_entries(z.gen), lambda e: e.key != z.k))
                ELSE z.gen END,
           CASE WHEN z.rank = 'species' AND z.outcome IN ('inserted', 'updated') THEN map_concat(z.spe, MAP([z.k], [[z.p]]))
                WHEN z.rank = 'species' AND z.outcome = 'deleted'
                    THEN map_from_entries(list_filter(map_entries(z.spe), lambda e: e.key != z.k))
                ELSE z.spe END
    FROM (
        SELECT c.i, c.seq, c.rank, c.k, c.p, w.fam, w.gen, w.spe,
               CASE
                   WHEN c.op = 'delete' THEN CASE
                       WHEN c.k IS NULL THEN 'invalid_id'
                       WHEN NOT (CASE c.rank WHEN 'family' THEN list_contains(w.fam, c.k)
                                             WHEN 'genus' THEN list_contains(map_keys(w.gen), c.k)
                                             ELSE list_contains(map_keys(w.spe), c.k) END) THEN 'not_found'
                       WHEN (CASE c.rank
                                WHEN 'family' THEN list_contains(x.fam_refs, c.k)
                                    OR len(list_filter(map_values(w.gen), lambda v: list_contains(v, c.k))) > 0
                                WHEN 'genus' THEN list_contains(x.gen_refs, c.k)
                                    OR len(list_filter(map_values(w.spe), lambda v: list_contains(v, c.k))) > 0
                                ELSE list_contains(x.spe_refs, c.k) END) THEN 'has_children'
                       ELSE 'deleted' END
                   WHEN c.id IS NULL OR c.name IS NULL OR (c.rank != 'family' AND c.parent_id IS NULL) THEN 'missing_required'
                   WHEN c.k IS NULL OR (c.rank != 'family' AND c.p IS NULL) THEN 'invalid_id'
                   WHEN c.op = 'insert' THEN CASE
                       WHEN NOT (CASE c.rank WHEN 'family' THEN true
                                             WHEN 'genus' THEN list_contains(w.fam, c.p)
                                             ELSE list_contains(map_keys(w.gen), c.p) END) THEN 'missing_parent'
                       WHEN (CASE c.rank WHEN 'family' THEN list_contains(w.fam, c.k)
                                         WHEN 'genus' THEN list_contains(map_keys(w.gen), c.k)
                                         ELSE list_contains(map_keys(w.spe), c.k) END) THEN 'duplicate_id'
                       ELSE 'inserted' END
                   ELSE CASE
                       WHEN NOT (CASE c.rank WHEN 'family' THEN list_contains(w.fam, c.k)
                                             WHEN 'genus' THEN list_contains(map_keys(w.gen), c.k)
                                             ELSE list_contains(map_keys(w.spe), c.k) END) THEN 'not_found'
                       WHEN NOT (CASE c.rank WHEN 'family' THEN true
                                             WHEN 'genus' THEN list_contains(w.fam, c.p)
                                             ELSE list_contains(map_keys(w.gen), c.p) END) THEN 'missing_parent'
                       ELSE 'updated' END
               END AS outcome
        FROM walk w JOIN changes c ON c.i = w.i + 1 CROSS JOIN fixed x
    ) z
)
SELECT seq, outcome FROM walk WHERE i > 0

-- Every species row with the status of the highest-seq valid species update patch for its id, if any.
WITH c AS (
    SELECT seq, conservation_status,
           regexp_replace(regexp_replace(lower(trim(id)), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s
    FROM taxon_changes WHERE rank = 'species' AND op = 'update'
),
patches AS (
    SELECT regexp_replace(replace(s, '-', ''), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS cid,
           seq, conservation_status
    FROM c WHERE regexp_full_match(s, '[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
winner AS (
    SELECT cid, conservation_status FROM (
        SELECT *, row_number() OVER (PARTITION BY cid ORDER BY seq DESC) AS rn FROM patches
    ) WHERE rn = 1
)
SELECT s.id, s.genus_id, s.specific_epithet, s.authority, s.publication_year,
       CASE WHEN w.cid IS NOT NULL THEN w.conservation_status ELSE s.conservation_status END AS conservation_status
FROM species s LEFT JOIN winner w ON w.cid = s.id

-- Genera of families whose name contains 'aceae', with distinct species, species with a status, earliest year.
WITH fg AS (
    SELECT f.id AS family_id, min(f.name) AS family_name, g.id AS genus_id, min(g.name) AS genus_name
    FROM families f JOIN genera g ON g.family_id = f.id
    WHERE translate(f.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          LIKE '%' || translate('aceae', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
    GROUP BY f.id, g.id
),
sp AS (
    SELECT genus_id, count(DISTINCT id) AS species,
           count(DISTINCT CASE WHEN conservation_status IS NOT NULL THEN id END) AS with_status,
           min(publication_year) AS earliest_year
    FROM species GROUP BY genus_id
)
SELECT fg.family_id, fg.family_name, fg.genus_id, fg.genus_name,
       coalesce(sp.species, 0) AS species, coalesce(sp.with_status, 0) AS with_status, sp.earliest_year
FROM fg LEFT JOIN sp ON sp.genus_id = fg.genus_id

-- Each proposed family name with the stored families whose names contain it under LIKE rules with only A-Z folded.
WITH terms AS (
    SELECT DISTINCT name AS term FROM taxon_changes WHERE rank = 'family' AND op = 'insert' AND name IS NOT NULL
)
SELECT t.term, f.id AS family_id, f.name AS family_name
FROM terms t JOIN families f
  ON translate(f.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     LIKE '%' || translate(t.term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
WHERE f.name IS NOT NULL

-- Distinct (species id, "Genus epithet") whose full name contains 'a %ica' under LIKE rules with only A-Z folded.
SELECT DISTINCT s.id AS species_id, g.name || ' ' || s.specific_epithet AS full_name
FROM species s JOIN genera g ON s.genus_id = g.id
WHERE g.name IS NOT NULL AND s.specific_epithet IS NOT NULL
  AND translate(g.name || ' ' || s.specific_epithet, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE '%' || translate('a %ica', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'

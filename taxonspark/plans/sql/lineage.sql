-- Each species row with its genus and family rows; repeated rows multiply.
SELECT s.id AS species_id, s.specific_epithet, g.id AS genus_id, g.name AS genus_name,
       f.id AS family_id, f.name AS family_name
FROM species s JOIN genera g ON s.genus_id = g.id JOIN families f ON g.family_id = f.id

-- Genera of each stored family, repeats kept, ordered by family, name and genus id.
SELECT g.family_id, g.id AS genus_id, g.name, g.authority FROM genera g
WHERE g.family_id IN (SELECT id FROM families)
ORDER BY g.family_id, g.name NULLS LAST, g.id

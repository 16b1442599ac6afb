-- Distinct species per family and conservation status as stored (null its own group).
SELECT f.id AS family_id, s.conservation_status AS status, count(DISTINCT s.id) AS species
FROM species s JOIN genera g ON s.genus_id = g.id JOIN families f ON g.family_id = f.id
GROUP BY 1, 2

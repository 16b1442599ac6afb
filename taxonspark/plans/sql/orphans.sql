-- Child rows with a non-null parent id that matches no parent id exactly.
SELECT 'genera' AS table_name, id, family_id AS parent_id FROM genera c
WHERE family_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM families p WHERE p.id = c.family_id)
UNION ALL
SELECT 'species', id, genus_id FROM species c
WHERE genus_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genera p WHERE p.id = c.genus_id)
UNION ALL
SELECT 'specimens', id, species_id FROM specimens c
WHERE species_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM species p WHERE p.id = c.species_id)
UNION ALL
SELECT 'cultivation_records', id, environment_id FROM cultivation_records c
WHERE environment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM environments p WHERE p.id = c.environment_id)

-- Stored genera named as parents by species changes, repeats kept as stored.
SELECT g.* FROM genera g
WHERE g.id IN (SELECT parent_id FROM taxon_changes WHERE rank = 'species' AND parent_id IS NOT NULL)

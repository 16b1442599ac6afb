-- Stored families named as parents by genus changes, each stored row once.
SELECT DISTINCT f.* FROM families f
WHERE f.id IN (SELECT parent_id FROM taxon_changes WHERE rank = 'genus' AND parent_id IS NOT NULL)

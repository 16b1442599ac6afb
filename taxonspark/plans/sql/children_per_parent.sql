-- Distinct genera per family and distinct species per genus, 0 for parents without children.
SELECT 'family' AS parent_rank, p.id AS parent_id,
       (SELECT count(DISTINCT c.id) FROM genera c WHERE c.family_id = p.id) AS children
FROM (SELECT DISTINCT id FROM families WHERE id IS NOT NULL) p
UNION ALL
SELECT 'genus', p.id, (SELECT count(DISTINCT c.id) FROM species c WHERE c.genus_id = p.id)
FROM (SELECT DISTINCT id FROM genera WHERE id IS NOT NULL) p

-- Cultivation records per distinct species id, repeats included, 0 when none.
SELECT p.id AS species_id, (SELECT count(*) FROM cultivation_records r WHERE r.species_id = p.id) AS records
FROM (SELECT DISTINCT id FROM species WHERE id IS NOT NULL) p

-- Stored species named by context requests, repeats kept as stored.
SELECT s.* FROM species s WHERE s.id IN (SELECT plant_id FROM context_requests)

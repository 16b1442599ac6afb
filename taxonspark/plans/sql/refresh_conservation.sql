-- Per stored species id with assessments: the status of its newest assessment (latest assessed_at, then highest seq).
SELECT species_id, status, assessed_at, seq FROM (
    SELECT a.*, row_number() OVER (PARTITION BY species_id ORDER BY assessed_at DESC, seq DESC) AS rn
    FROM conservation_assessments a WHERE species_id IN (SELECT id FROM species WHERE id IS NOT NULL)
) WHERE rn = 1

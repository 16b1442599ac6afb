-- Per species, each assessment whose status differs from the one before it in (assessed_at, seq) order,
-- nulls compared as values; the first assessment of a species always counts, from no status.
SELECT species_id, seq, assessed_at, prev_status AS from_status, status AS to_status, rn = 1 AS is_first FROM (
    SELECT *, lag(status) OVER w AS prev_status, row_number() OVER w AS rn
    FROM conservation_assessments WHERE species_id IS NOT NULL
    WINDOW w AS (PARTITION BY species_id ORDER BY assessed_at, seq)
) WHERE rn = 1 OR prev_status IS DISTINCT FROM status

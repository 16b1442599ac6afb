-- Per table and UTC day of recording: stored rows whose first arrival came more than 7 x 24 hours later.
WITH stored AS (
    SELECT 'environments' AS table_name, id, recorded_at FROM environments
    UNION ALL SELECT 'cultivation_records', id, recorded_at FROM cultivation_records
),
firsts AS (SELECT table_name, row_id AS id, min(received_at) AS arrived FROM arrivals GROUP BY ALL)
SELECT table_name, recorded_at::DATE AS day, count(*) AS rows, min(arrived) AS first_received_at, max(arrived) AS last_received_at
FROM stored JOIN firsts USING (table_name, id)
WHERE epoch_us(arrived) - epoch_us(recorded_at) > 7 * 24 * 3600 * 1000000::BIGINT GROUP BY ALL

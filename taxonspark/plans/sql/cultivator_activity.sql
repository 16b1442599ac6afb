-- Per cultivator: distinct records and species, first and last record time, distinct UTC days.
SELECT cultivator, count(DISTINCT id) AS records, count(DISTINCT species_id) AS species,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       count(DISTINCT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS active_days
FROM cultivation_records WHERE cultivator IS NOT NULL GROUP BY cultivator

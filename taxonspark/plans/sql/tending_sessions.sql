-- Each cultivator's records in runs without a pause of more than 30 minutes.
WITH r AS (
    SELECT cultivator, recorded_at, species_id,
           CASE WHEN recorded_at - lag(recorded_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM cultivation_records WHERE cultivator IS NOT NULL
    WINDOW w AS (PARTITION BY cultivator ORDER BY recorded_at)
),
s AS (SELECT *, sum(opens) OVER (PARTITION BY cultivator ORDER BY recorded_at RANGE UNBOUNDED PRECEDING) AS session FROM r)
SELECT cultivator, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS records,
       count(DISTINCT species_id) AS species
FROM s GROUP BY cultivator, session

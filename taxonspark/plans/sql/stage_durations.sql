-- Closed stage spans per stage: count and min, mean, max length in seconds.
WITH r AS (
    SELECT DISTINCT * FROM cultivation_records
    WHERE species_id IS NOT NULL
      AND growth_stage IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest', 'Drying', 'Curing')
),
o AS (
    SELECT species_id, growth_stage, recorded_at,
           row_number() OVER w AS rn,
           CASE WHEN lag(growth_stage) OVER w = growth_stage THEN 0 ELSE 1 END AS starts
    FROM r
    WINDOW w AS (PARTITION BY species_id ORDER BY recorded_at, id NULLS FIRST, notes NULLS FIRST, growth_stage)
),
s AS (
    SELECT *, sum(starts) OVER (PARTITION BY species_id ORDER BY rn) AS span_no FROM o
),
spans AS (
    SELECT species_id, span_no, min(growth_stage) AS growth_stage, min(recorded_at) AS started_at, count(*) AS records
    FROM s GROUP BY species_id, span_no
),
timeline AS (
    SELECT species_id, span_no, growth_stage, started_at,
           lead(started_at) OVER (PARTITION BY species_id ORDER BY span_no) AS ended_at,
           lead(growth_stage) OVER (PARTITION BY species_id ORDER BY span_no) AS next_stage, records
    FROM spans
)
SELECT growth_stage, count(*) AS spans,
       min((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS min_seconds,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS mean_seconds,
       max((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM timeline WHERE ended_at IS NOT NULL GROUP BY growth_stage

-- The day by which half of the spans that got as far as a species' present one had ended.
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
    SELECT species_id, growth_stage, started_at, lead(started_at) OVER (PARTITION BY species_id ORDER BY span_no) AS ended_at
    FROM spans
),
latest AS (SELECT species_id, max(recorded_at) AS seen_at FROM r GROUP BY species_id),
lengths AS (
    SELECT species_id, growth_stage, started_at, ended_at IS NOT NULL AS closed,
           CAST((epoch_us(coalesce(ended_at, seen_at)) - epoch_us(started_at)) // 86400000000 AS INTEGER) AS days
    FROM timeline JOIN latest USING (species_id)
),
per_length AS (
    SELECT growth_stage, days, count(*) FILTER (closed) AS ended, count(*) AS spans FROM lengths GROUP BY ALL
),
listed AS (
    SELECT *, CAST(sum(spans) OVER (PARTITION BY growth_stage ORDER BY days DESC) AS BIGINT) AS at_risk FROM per_length
),
curve AS (
    SELECT growth_stage, days, at_risk, ended,
           product(1 - ended / at_risk) OVER (PARTITION BY growth_stage ORDER BY days) AS staying
    FROM listed WHERE ended > 0
),
present AS (
    SELECT l.*, coalesce((SELECT arg_max(c.staying, c.days) FROM curve c WHERE c.growth_stage = l.growth_stage AND c.days < l.days), 1) AS share
    FROM lengths l WHERE NOT closed
)
SELECT species_id, growth_stage, started_at, days AS days_so_far,
       CAST(started_at AS DATE) + (
           SELECT min(c.days) FROM curve c
           WHERE c.growth_stage = p.growth_stage AND c.days >= p.days AND c.staying <= p.share / 2 + 1e-9
       ) AS expected_on
FROM present p

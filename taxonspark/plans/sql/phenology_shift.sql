-- Per species and valid growth stage: the day of the year on which the stage first appears, and its trend over UTC years.
WITH onsets AS (
    SELECT species_id, growth_stage, year(recorded_at) AS y, dayofyear(min(recorded_at)) AS onset
    FROM cultivation_records
    WHERE species_id IS NOT NULL
      AND growth_stage IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest', 'Drying', 'Curing')
    GROUP BY ALL
)
SELECT species_id, growth_stage, count(*) AS years_seen, min(y) AS first_year, max(y) AS last_year, avg(onset) AS mean_onset,
       CASE WHEN count(*) > 1 THEN round(regr_slope(onset, y), 6) END AS shift
FROM onsets GROUP BY ALL

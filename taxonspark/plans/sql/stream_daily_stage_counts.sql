-- Final state of the streamed counts: records and distinct species per UTC day and valid growth stage.
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, growth_stage, count(*) AS records,
       count(DISTINCT species_id) AS species
FROM cultivation_records
WHERE growth_stage IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest', 'Drying', 'Curing')
GROUP BY 1, 2

-- Count, min, mean and max of each reading per species and valid growth stage, over record-reading pairs.
WITH p AS (
    SELECT r.species_id, r.growth_stage, e.*
    FROM cultivation_records r JOIN environments e ON r.environment_id = e.id
    WHERE r.species_id IS NOT NULL
      AND r.growth_stage IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest', 'Drying', 'Curing')
)
SELECT species_id, growth_stage, count(*) AS pairs,
       min(CAST(temperature_celsius AS DOUBLE)) AS temp_min, avg(CAST(temperature_celsius AS DOUBLE)) AS temp_mean,
       max(CAST(temperature_celsius AS DOUBLE)) AS temp_max,
       min(CAST(humidity_percent AS DOUBLE)) AS humidity_min, avg(CAST(humidity_percent AS DOUBLE)) AS humidity_mean,
       max(CAST(humidity_percent AS DOUBLE)) AS humidity_max,
       min(CAST(ph_level AS DOUBLE)) AS ph_min, avg(CAST(ph_level AS DOUBLE)) AS ph_mean,
       max(CAST(ph_level AS DOUBLE)) AS ph_max,
       min(CAST(light_hours AS DOUBLE)) AS light_min, avg(CAST(light_hours AS DOUBLE)) AS light_mean,
       max(CAST(light_hours AS DOUBLE)) AS light_max,
       min(CAST(co2_ppm AS DOUBLE)) AS co2_min, avg(CAST(co2_ppm AS DOUBLE)) AS co2_mean,
       max(CAST(co2_ppm AS DOUBLE)) AS co2_max
FROM p GROUP BY species_id, growth_stage

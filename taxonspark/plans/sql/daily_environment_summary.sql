-- Readings per UTC day with the mean of each reading over its non-null values.
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       avg(CAST(temperature_celsius AS DOUBLE)) AS temp_mean, avg(CAST(humidity_percent AS DOUBLE)) AS humidity_mean,
       avg(CAST(ph_level AS DOUBLE)) AS ph_mean, avg(CAST(light_hours AS DOUBLE)) AS light_mean,
       avg(CAST(co2_ppm AS DOUBLE)) AS co2_mean
FROM environments GROUP BY 1

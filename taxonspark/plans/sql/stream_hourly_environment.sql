-- Final state of the streamed hourly windows: readings and mean temperature, humidity and CO2 per UTC hour.
SELECT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS window_start, count(*) AS readings,
       avg(CAST(temperature_celsius AS DOUBLE)) AS temp_mean, avg(CAST(humidity_percent AS DOUBLE)) AS humidity_mean,
       avg(CAST(co2_ppm AS DOUBLE)) AS co2_mean
FROM environments GROUP BY 1

-- Readings outside their physical range, one row per reading row and column: temperature -50..60 C,
-- humidity 0..100 %, pH 0..14, light 0..24 h, CO2 at least 0 ppm; NaN counts as outside, null as missing.
SELECT id, recorded_at, "column", value FROM (
    SELECT id, recorded_at, 'temperature_celsius' AS "column", CAST(temperature_celsius AS DOUBLE) AS value FROM environments
    UNION ALL SELECT id, recorded_at, 'humidity_percent', CAST(humidity_percent AS DOUBLE) FROM environments
    UNION ALL SELECT id, recorded_at, 'ph_level', CAST(ph_level AS DOUBLE) FROM environments
    UNION ALL SELECT id, recorded_at, 'light_hours', CAST(light_hours AS DOUBLE) FROM environments
    UNION ALL SELECT id, recorded_at, 'co2_ppm', CAST(co2_ppm AS DOUBLE) FROM environments
)
WHERE value IS NOT NULL AND (
       ("column" = 'temperature_celsius' AND (value < -50 OR value > 60 OR isnan(value)))
    OR ("column" = 'humidity_percent' AND (value < 0 OR value > 100 OR isnan(value)))
    OR ("column" = 'ph_level' AND (value < 0 OR value > 14 OR isnan(value)))
    OR ("column" = 'light_hours' AND (value < 0 OR value > 24 OR isnan(value)))
    OR ("column" = 'co2_ppm' AND value < 0)
)

-- Each cultivation record with its environment reading, or null readings when it has none.
SELECT r.id AS record_id, r.species_id, r.growth_stage, r.recorded_at, r.environment_id,
       e.temperature_celsius, e.humidity_percent, e.ph_level, e.light_hours, e.co2_ppm, e.recorded_at AS reading_at
FROM cultivation_records r LEFT JOIN environments e ON r.environment_id = e.id

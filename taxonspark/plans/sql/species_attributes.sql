-- Every species row with a flag for a present (non-null) conservation status.
SELECT *, conservation_status IS NOT NULL AS has_conservation_status FROM species

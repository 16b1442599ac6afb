-- Distinct non-null growth stages outside the eight valid ones, with the records holding each.
SELECT growth_stage, count(*) AS rows FROM cultivation_records
WHERE growth_stage IS NOT NULL
  AND growth_stage NOT IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest', 'Drying', 'Curing')
GROUP BY growth_stage

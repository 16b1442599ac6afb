-- One row per stored row and required column that is null; empty text and empty lists are present.
SELECT 'families' AS table_name, id, 'id' AS "column" FROM families WHERE id IS NULL
UNION ALL SELECT 'families', id, 'name' FROM families WHERE name IS NULL
UNION ALL SELECT 'genera', id, 'id' FROM genera WHERE id IS NULL
UNION ALL SELECT 'genera', id, 'family_id' FROM genera WHERE family_id IS NULL
UNION ALL SELECT 'genera', id, 'name' FROM genera WHERE name IS NULL
UNION ALL SELECT 'species', id, 'id' FROM species WHERE id IS NULL
UNION ALL SELECT 'species', id, 'genus_id' FROM species WHERE genus_id IS NULL
UNION ALL SELECT 'species', id, 'specific_epithet' FROM species WHERE specific_epithet IS NULL
UNION ALL SELECT 'specimens', id, 'id' FROM specimens WHERE id IS NULL
UNION ALL SELECT 'specimens', id, 'species_id' FROM specimens WHERE species_id IS NULL
UNION ALL SELECT 'environments', id, 'id' FROM environments WHERE id IS NULL
UNION ALL SELECT 'environments', id, 'recorded_at' FROM environments WHERE recorded_at IS NULL
UNION ALL SELECT 'cultivation_records', id, 'id' FROM cultivation_records WHERE id IS NULL
UNION ALL SELECT 'cultivation_records', id, 'species_id' FROM cultivation_records WHERE species_id IS NULL
UNION ALL SELECT 'cultivation_records', id, 'growth_stage' FROM cultivation_records WHERE growth_stage IS NULL
UNION ALL SELECT 'cultivation_records', id, 'photos' FROM cultivation_records WHERE photos IS NULL
UNION ALL SELECT 'cultivation_records', id, 'recorded_at' FROM cultivation_records WHERE recorded_at IS NULL
UNION ALL SELECT 'cultivation_records', id, 'cultivator' FROM cultivation_records WHERE cultivator IS NULL

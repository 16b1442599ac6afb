-- Distinct (rank, id, name) at all three ranks whose name contains 'ION' under LIKE rules with only A-Z folded.
SELECT DISTINCT rank, id, name FROM (
    SELECT 'family' AS rank, id, name FROM families
    UNION ALL SELECT 'genus', id, name FROM genera
    UNION ALL SELECT 'species', id, specific_epithet FROM species
)
WHERE translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE '%' || translate('ION', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'

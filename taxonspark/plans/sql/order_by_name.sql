-- Families then genera, by name in code-point order with null names last, ties by id.
SELECT * FROM (
    SELECT 'family' AS rank, id, name FROM families
    UNION ALL SELECT 'genus', id, name FROM genera
)
ORDER BY rank, name NULLS LAST, id

-- Naming findings per (rank, id): empty or blank name or authority, name repeated under one parent, year before 1753.
WITH t AS (
    SELECT 'family' AS rank, id, '' AS parent, name, authority, CAST(NULL AS INTEGER) AS year FROM families
    UNION ALL SELECT 'genus', id, family_id, name, authority, NULL FROM genera
    UNION ALL SELECT 'species', id, genus_id, specific_epithet, authority, publication_year FROM species
),
shared AS (
    SELECT rank, parent, name FROM t
    WHERE id IS NOT NULL AND parent IS NOT NULL AND name IS NOT NULL
    GROUP BY rank, parent, name HAVING count(DISTINCT id) > 1
)
SELECT DISTINCT rank, id, finding FROM (
    SELECT rank, id, 'empty_name' AS finding FROM t WHERE name IS NULL OR regexp_full_match(name, '[\s\p{Z}]*')
    UNION ALL SELECT rank, id, 'empty_authority' FROM t WHERE authority IS NULL OR regexp_full_match(authority, '[\s\p{Z}]*')
    UNION ALL SELECT rank, id, 'early_year' FROM t WHERE year < 1753
    UNION ALL SELECT t.rank, t.id, 'repeated_name' FROM t JOIN shared s
        ON t.rank = s.rank AND t.parent = s.parent AND t.name = s.name
    WHERE t.id IS NOT NULL
)

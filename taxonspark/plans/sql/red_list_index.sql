-- Per family and UTC year: species whose newest assessment by the year's end has a weight, and 1 - sum of weights / (5 x species).
WITH years AS (
    SELECT unnest(range(min(year(assessed_at)), max(year(assessed_at)) + 1)) AS year FROM conservation_assessments
),
standing AS (
    SELECT y.year, a.species_id, arg_max(upper(trim(coalesce(a.status, ''))), (a.assessed_at, a.seq)) AS status
    FROM years y JOIN conservation_assessments a ON year(a.assessed_at) <= y.year GROUP BY ALL
),
weights(status, weight) AS (
    VALUES ('LC', 0), ('LEAST CONCERN', 0), ('NT', 1), ('NEAR THREATENED', 1), ('VU', 2), ('VULNERABLE', 2), ('EN', 3),
           ('ENDANGERED', 3), ('CR', 4), ('CRITICALLY ENDANGERED', 4), ('EW', 5), ('EXTINCT IN THE WILD', 5), ('EX', 5), ('EXTINCT', 5)
),
homes AS (
    SELECT DISTINCT s.id AS species_id, f.id AS family_id
    FROM species s JOIN genera g ON s.genus_id = g.id JOIN families f ON g.family_id = f.id
)
SELECT family_id, year, count(*) AS species, 1 - sum(weight) / (5 * count(*)) AS rli
FROM standing JOIN weights USING (status) JOIN homes USING (species_id) GROUP BY ALL

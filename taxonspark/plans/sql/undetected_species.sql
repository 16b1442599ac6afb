-- Species found per location, and the bias-corrected Chao1 estimate of how many there are.
WITH t AS (
    SELECT location, id,
           regexp_replace(regexp_replace(lower(trim(species_id, ' ')), '^urn:uuid:', ''), '^\{|\}$', '', 'g') AS s
    FROM specimens WHERE location IS NOT NULL
),
canonical AS (
    SELECT location, id,
           CASE WHEN regexp_full_match(s, '[0-9a-f]{32}')
                THEN concat_ws('-', s[1:8], s[9:12], s[13:16], s[17:20], s[21:32]) ELSE s END AS species
    FROM t
),
found AS (
    SELECT DISTINCT * FROM canonical
    WHERE regexp_full_match(species, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
per_species AS (SELECT location, species, count(*) AS n FROM found GROUP BY ALL),
counts AS (
    SELECT location, count(*) AS species_found, count(*) FILTER (n = 1) AS singles, count(*) FILTER (n = 2) AS doubles
    FROM per_species GROUP BY location
),
ids AS (SELECT location, count(DISTINCT id) AS specimens FROM found GROUP BY location)
SELECT location, specimens, species_found, singles, doubles,
       species_found + singles * (singles - 1) / (2 * (doubles + 1)) AS species_estimate
FROM ids JOIN counts USING (location)

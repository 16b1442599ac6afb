-- One document per distinct species: "SPECIES: epithet (authority)", a newline, "RECORDS: n".
WITH sp AS (SELECT DISTINCT id, specific_epithet, authority FROM species),
n AS (SELECT species_id, count(*) AS records FROM cultivation_records GROUP BY species_id)
SELECT sp.id AS doc_id,
       'SPECIES: ' || coalesce(sp.specific_epithet, '') || ' (' || coalesce(sp.authority, '') || ')' || chr(10)
       || 'RECORDS: ' || CAST(coalesce(n.records, 0) AS VARCHAR) AS content
FROM sp LEFT JOIN n ON n.species_id = sp.id

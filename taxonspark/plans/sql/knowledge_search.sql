-- Per request, its plant's distinct (record id, notes) ranked by the share of query words found, within budgets.
WITH req AS (
    SELECT request_id, plant_id, max_documents, max_tokens,
           list_distinct(list_transform(regexp_extract_all(query, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS qwords
    FROM context_requests
),
docs AS (
    SELECT species_id, id, notes, list_transform(regexp_extract_all(notes, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
    FROM (SELECT DISTINCT species_id, id, notes FROM cultivation_records WHERE notes IS NOT NULL)
),
scored AS (
    SELECT r.request_id, r.max_documents, r.max_tokens, d.id, d.notes, len(d.words) AS nwords,
           len(list_filter(r.qwords, lambda q: list_contains(d.words, q))) / len(r.qwords) AS score
    FROM req r JOIN docs d ON d.species_id = r.plant_id
    WHERE len(r.qwords) > 0
),
ranked AS (
    SELECT *, row_number() OVER w AS rank, sum(nwords) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS used
    FROM scored WHERE score > 0
    WINDOW w AS (PARTITION BY request_id ORDER BY score DESC, id, notes)
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id AS record_id, score
FROM ranked WHERE rank <= max_documents AND used <= max_tokens

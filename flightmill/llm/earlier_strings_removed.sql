WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT doc_id, place, data[place:place] AS byte, data[place:place + 99] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM texts)
), repeats AS (
    SELECT doc_id, place, byte,
           octet_length(string) = 100
               AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS is_repeat
    FROM bytes
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM repeats
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM marked
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id

-- A byte goes if one of the 50 strings that cover it also starts in an earlier document. Bytes are written in hex.
WITH placed AS (
    SELECT doc_id, place, hex(bytes[place:place + 49]) AS passage
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place FROM documents)
),
judged AS (
    SELECT doc_id, place, passage[:2] AS byte,
           strlen(passage) = 100 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM placed
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged),
runs AS (SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id

-- All pairs that share a shingle are compared, and the links are followed to their end.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM {{document_words}} WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id

WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT doc_id, place, word, place + 50 <= n_words AS is_whole,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        ) AS passage
    FROM places
), repeats AS (
    SELECT doc_id, place, word,
        is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS starts_repeat
    FROM windows
), judged AS (
    SELECT doc_id, place, word,
        bool_or(starts_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
        ) AS is_removed
    FROM repeats
)
SELECT doc_id,
    count(word) AS n_words,
    count(word) FILTER (WHERE is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT is_removed), ''))
        AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id

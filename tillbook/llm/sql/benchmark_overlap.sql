WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), spans AS (
    SELECT DISTINCT least(len(words), 10) AS span FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, span,
        unnest(range(len(words) - span + 1)) AS start,
        unnest(list_transform(
            range(len(words) - span + 1), lambda i: array_to_string(words[i + 1:i + span], ' ')
        )) AS passage
    FROM texts JOIN spans ON span <= len(words)
    WHERE NOT is_item OR span = least(len(words), 10)
), hit_words AS (
    SELECT own.id, item.id::VARCHAR AS item_id,
        unnest(range(own.start, own.start + own.span)) AS place
    FROM windows AS own JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT own.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item

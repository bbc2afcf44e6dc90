WITH versions AS (
    SELECT *, row_number() OVER line = 1 AS is_first
    FROM {compared_messages}
    WINDOW line AS (PARTITION BY order_id, sku ORDER BY arrived_at, feed_id)
    QUALIFY NOT coalesce(content = lag(content) OVER line, content_known)
)
SELECT
    feed_id, order_id, sku, status,
    (row_number() OVER kept)::INTEGER AS version_no,
    if(is_first AND NOT key_known, 'new', 'changed') AS change_kind,
    arrived_at AS valid_from,
    lead(arrived_at) OVER kept AS valid_to
FROM versions
WINDOW kept AS (PARTITION BY order_id, sku ORDER BY arrived_at, feed_id)

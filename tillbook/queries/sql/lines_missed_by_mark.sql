SELECT
    order_id, sku, feed_id, arrived_at, status, ordered_at AS order_ts,
    CASE WHEN ordered_at IS NULL THEN 'no time' WHEN key_known THEN 'changed' ELSE 'late' END
        AS miss_kind
FROM {compared_messages}
WHERE feed_id IN (SELECT feed_id FROM {winners})
    AND NOT content_known
    AND (ordered_at IS NULL OR ordered_at <= (SELECT max(c.order_ts) FROM {clean_orders} c))

-- The last message of each line.
SELECT *
FROM {keyed_messages}
QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY arrived_at DESC, feed_id DESC) = 1

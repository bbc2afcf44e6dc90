WITH lines AS {winners}
SELECT t.*, feed_id, arrived_at
FROM {typed_columns} t
JOIN lines l ON t.order_id = l.order_id AND t.sku = l.sku

WITH orders_raw AS (SELECT * EXCLUDE (feed_id, arrived_at) FROM order_feed)
SELECT * FROM {clean_orders}

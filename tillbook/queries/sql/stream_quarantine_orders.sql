WITH orders_raw AS (SELECT * EXCLUDE (feed_id, arrived_at) FROM (SELECT DISTINCT * FROM order_feed))
SELECT * FROM {quarantine_orders}

-- Each message of the feed once, judged.
WITH orders_raw AS (SELECT DISTINCT * FROM order_feed)
SELECT * FROM {judged_rows}

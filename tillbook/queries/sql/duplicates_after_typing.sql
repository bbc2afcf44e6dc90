SELECT
    order_id, sku, customer_id, status, currency, line_total, order_ts AS order_minute, copies,
    round(line_total * (copies - 1), 2) AS surplus_total
FROM (
    SELECT * REPLACE (date_trunc('minute', order_ts) AS order_ts), count(*) AS copies
    FROM {clean_orders}
    GROUP BY ALL
)
WHERE copies > 1

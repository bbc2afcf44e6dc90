WITH lines AS (
    SELECT *
    FROM {keyed_messages}
    WHERE status = 'completed' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, sku ORDER BY arrived_at, feed_id) = 1
),
orders_raw AS {raw_columns}
SELECT
    date_trunc('hour', order_ts) AS hour_start,
    country,
    count(*) AS line_count,
    round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_eur
FROM {order_lines_eur}
WHERE order_ts IS NOT NULL AND amount_eur IS NOT NULL
GROUP BY ALL

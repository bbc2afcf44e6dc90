WITH orders_raw AS (WITH lines AS {winners} SELECT * FROM {raw_columns})
SELECT
    customer_id,
    round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS total_spend_eur,
    count(*) AS line_count
FROM {order_lines_eur}
WHERE status = 'completed'
GROUP BY customer_id

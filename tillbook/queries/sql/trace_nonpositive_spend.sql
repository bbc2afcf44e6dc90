SELECT
    customer_id,
    round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS total_spend_eur,
    count(*) FILTER (line_total = 0) AS free_lines,
    count(*) FILTER (line_total < 0) AS negative_lines,
    count(*) FILTER (line_total > 0) AS paid_lines,
    count(*) FILTER (line_total IS NULL) AS unpriced_lines,
    CASE
        WHEN total_spend_eur < 0 THEN 'negative'
        WHEN total_spend_eur IS NULL THEN 'unpriced'
        WHEN free_lines = count(*) THEN 'free items'
        ELSE 'nets to zero'
    END AS verdict
FROM {order_lines_eur}
WHERE status = 'completed'
GROUP BY customer_id
HAVING coalesce(total_spend_eur, 0) <= 0

SELECT
    customer_id,
    round(sum(amount) FILTER (status = 'completed'), 2)::DOUBLE AS total_spend_eur,
    round(sum(amount) FILTER (status = 'refunded'), 2)::DOUBLE AS refunded_eur,
    round(sum(amount), 2)::DOUBLE AS spend_with_refunds_eur,
    count(*) FILTER (status = 'refunded') AS refunded_lines
FROM (SELECT *, amount_eur::DECIMAL(38, 10) AS amount FROM {order_lines_eur})
WHERE status IN ('completed', 'refunded')
GROUP BY customer_id

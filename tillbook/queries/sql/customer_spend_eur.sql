SELECT customer_id, round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS total_spend_eur
FROM {order_lines_eur}
WHERE status = 'completed'
GROUP BY customer_id

WITH earlier AS (
    WITH fx_quotes AS (SELECT * FROM fx_quotes WHERE published_at <= '2025-07-01 06:00:00')
    SELECT fx_date AS fx_reference_date, currency, rate_to_eur AS old_rate FROM {build_fx_rates}
)
SELECT
    customer_id,
    count(*) FILTER (old_rate IS DISTINCT FROM rate_to_eur) AS restated_lines,
    round(sum(line_total / old_rate)::DECIMAL(38, 9), 2)::DOUBLE AS old_spend_eur,
    round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS new_spend_eur
FROM {order_lines_eur}
LEFT JOIN earlier USING (fx_reference_date, currency)
WHERE status = 'completed'
GROUP BY customer_id
HAVING restated_lines > 0

WITH orders_raw AS {current_source},
old_rates AS (
    WITH fx_quotes AS (FROM fx_quotes WHERE published_at <= TIMESTAMP '2025-07-01 06:00:00')
    SELECT fx_date AS fx_reference_date, currency, rate_to_eur AS old_rate FROM {build_fx_rates}
),
sales AS (
    FROM {order_lines_eur} LEFT JOIN old_rates USING (fx_reference_date, currency)
    WHERE status = 'completed'
)
SELECT
    total_kind, customer_id, country,
    round(sum((line_total / old_rate)::DECIMAL(38, 12)), 2)::DOUBLE AS previous_eur,
    round(sum(amount_eur::DECIMAL(38, 12)), 2)::DOUBLE AS total_eur,
    count(*) FILTER (old_rate IS DISTINCT FROM rate_to_eur) AS repriced_lines,
    if(total_kind = 'country', coalesce(sum(amount_eur::DECIMAL(38, 12)) > 40000, false), NULL)
        AS qualifies
FROM (
    SELECT 'customer' AS total_kind, * EXCLUDE (country) FROM sales
    UNION ALL BY NAME
    SELECT 'country' AS total_kind, * EXCLUDE (customer_id)
    FROM sales
    WHERE category IN ('Books', 'Electronics')
)
GROUP BY total_kind, customer_id, country

WITH rates AS {pull_fx_rates},
orders_raw AS {ingest_order_pages},
priced AS (
    SELECT *, (line_total / rate_to_eur)::DECIMAL(38, 12) AS amount_eur
    FROM (SELECT *, fx_reference_date AS fx_date FROM {clean_orders})
    LEFT JOIN rates USING (fx_date, currency)
),
counted AS (SELECT * FROM priced WHERE status = 'completed' AND rate_to_eur IS NOT NULL),
spend AS (SELECT round(sum(amount_eur), 2) AS amount FROM counted GROUP BY customer_id),
revenue AS (
    SELECT round(sum(amount_eur), 2) AS amount
    FROM counted
    WHERE category IN ('Books', 'Electronics')
    GROUP BY country
    HAVING sum(amount_eur) > 40000
)
SELECT
    *,
    printf(
        'Data quality — missing_rates=%d, negatives=%d, customers=%d, countries=%d',
        missing_rates, negatives, customers, countries
    ) AS report
FROM (
    SELECT
        (SELECT count(*) FROM orders_raw) AS raw_rows,
        (SELECT count(*) FROM priced) AS clean_rows,
        (SELECT count(*) FROM {quarantine_orders}) AS quarantine_rows,
        (SELECT count(*) FROM rates) AS fx_rows,
        (SELECT count(*) - count(rate_to_eur) FROM priced) AS missing_rates,
        (SELECT count(*) FILTER (amount < 0) FROM spend) AS negatives,
        (SELECT count(*) FROM spend) AS customers,
        (SELECT count(*) FROM revenue) AS countries,
        (SELECT sum(amount)::DOUBLE FROM spend) AS grand_total_eur,
        (SELECT sum(amount)::DOUBLE FROM revenue) AS revenue_total_eur
)

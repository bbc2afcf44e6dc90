WITH fx_quotes AS (SELECT * FROM fx_quotes WHERE published_at <= TIMESTAMP '2025-07-01 06:00:00')
SELECT
    DATE '2025-07-01' AS run_date,
    fx_rows, missing_rates, negatives, customers, countries, grand_total_eur, revenue_total_eur,
    'This is today''s report (2025-07-01): ' || report AS message
FROM {run_figures}

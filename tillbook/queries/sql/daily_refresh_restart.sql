WITH fx_quotes AS (SELECT * FROM fx_quotes WHERE published_at <= TIMESTAMP '2025-07-02 06:00:00')
SELECT
    'fx_rates' AS table_name, fx_date, currency,
    NULL::BIGINT AS customer_id, NULL::VARCHAR AS country, rate_to_eur AS amount
FROM {build_fx_rates}
UNION ALL
SELECT 'customer_spend_eur', NULL, NULL, customer_id, NULL, total_spend_eur
FROM {customer_spend_eur}
UNION ALL
SELECT 'country_category_revenue', NULL, NULL, NULL, country, revenue_eur
FROM {country_category_revenue}

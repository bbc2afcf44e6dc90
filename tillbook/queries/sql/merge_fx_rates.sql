WITH lines AS (SELECT * FROM order_feed),
earlier AS (
    WITH fx_quotes AS (SELECT * FROM fx_quotes WHERE published_at <= '2025-07-01 06:00:00')
    SELECT fx_date, currency, rate_to_eur AS previous_rate FROM {build_fx_rates}
),
now AS (
    WITH orders_raw AS (SELECT * FROM orders_raw UNION ALL BY NAME SELECT * FROM {raw_columns})
    SELECT * FROM {build_fx_rates}
)
SELECT
    *,
    CASE rate_to_eur = previous_rate WHEN true THEN 'kept' WHEN false THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM now
LEFT JOIN earlier USING (fx_date, currency)

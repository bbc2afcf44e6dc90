WITH orders_raw AS {ingest_order_pages},
dates AS (
    SELECT DISTINCT fx_reference_date AS fx_date FROM {clean_orders} WHERE fx_date IS NOT NULL
)
SELECT fx_date, 'EUR' AS currency, 1::DOUBLE AS rate_to_eur FROM dates
UNION ALL
SELECT fx_date, 'RON', first(rate ORDER BY fetched_at DESC, response_id DESC)
FROM dates
JOIN {answered_rates} ON requested_date = fx_date
WHERE rate IS NOT NULL
GROUP BY fx_date

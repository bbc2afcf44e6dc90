WITH orders_raw AS {ingest_order_pages},
used AS (
    SELECT fx_reference_date AS fx_date, currency, count(*) AS line_count
    FROM {clean_orders}
    WHERE currency = 'RON' AND fx_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    used.*,
    count(response_id) AS requests,
    count(rate) AS usable_answers,
    count(DISTINCT rate) AS distinct_rates,
    first(rate ORDER BY rate IS NULL, fetched_at DESC, response_id DESC) AS rate_to_eur
FROM used
LEFT JOIN {answered_rates} ON requested_date = fx_date
GROUP BY ALL

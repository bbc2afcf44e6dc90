WITH dates AS (
    SELECT DISTINCT fx_reference_date AS fx_date FROM {clean_orders} WHERE fx_date IS NOT NULL
)
SELECT fx_date, 'EUR' AS currency, 1::DOUBLE AS rate_to_eur FROM dates
UNION ALL
SELECT fx_date, currency, rate
FROM dates
ASOF JOIN (SELECT * FROM {daily_quotes} WHERE currency = 'RON') ON fx_date >= quote_date

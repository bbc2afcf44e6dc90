WITH pairs AS (
    SELECT fx_reference_date AS fx_date, currency, count(*) AS line_count
    FROM {clean_orders}
    WHERE fx_date IS NOT NULL AND currency IS NOT NULL
    GROUP BY ALL
),
quotes AS (SELECT *, max(quote_date) OVER (PARTITION BY currency) AS last_day FROM {daily_quotes})
SELECT
    fx_date, p.currency, line_count,
    if(p.currency = 'EUR', 1, rate) AS rate_to_eur,
    if(p.currency = 'EUR', fx_date, q.quote_date) AS quote_date,
    if(p.currency = 'EUR', 0, fx_date - q.quote_date)::INTEGER AS stale_days,
    CASE
        WHEN p.currency = 'EUR' THEN 'base'
        WHEN q.quote_date = fx_date THEN 'same day'
        WHEN fx_date > last_day THEN 'provisional'
        WHEN rate IS NOT NULL THEN 'carried'
        ELSE 'none'
    END AS rate_kind
FROM pairs p
ASOF LEFT JOIN quotes q ON p.currency = q.currency AND fx_date >= q.quote_date

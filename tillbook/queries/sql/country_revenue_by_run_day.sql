WITH known AS (
    SELECT *, max(quote_date) OVER (PARTITION BY run_date) AS last_day
    FROM (SELECT *, DATE '2025-06-28' + unnest(range(14))::INTEGER AS run_date FROM fx_quotes)
    WHERE currency = 'RON' AND isfinite(rate) AND rate > 0
        AND published_at <= run_date + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY run_date, quote_date ORDER BY published_at DESC, quote_id DESC
    ) = 1
),
replayed AS (
    SELECT *, DATE '2025-06-28' + unnest(range(14))::INTEGER AS run_date
    FROM {clean_orders}
    WHERE status = 'completed' AND category IN ('Books', 'Electronics')
        AND fx_reference_date IS NOT NULL AND line_total IS NOT NULL
),
sums AS (
    SELECT
        r.run_date, country,
        sum((line_total / if(r.currency = 'EUR', 1, rate))::DECIMAL(38, 12)) AS amount,
        count(*) FILTER (fx_reference_date > last_day) AS provisional_lines
    FROM replayed r
    ASOF LEFT JOIN known k
        ON r.run_date = k.run_date AND r.currency = k.currency AND fx_reference_date >= quote_date
    GROUP BY ALL
)
SELECT
    run_date, country, round(amount, 2)::DOUBLE AS revenue_eur, amount > 40000 AS qualifies,
    provisional_lines
FROM sums
WHERE amount IS NOT NULL

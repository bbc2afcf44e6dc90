WITH weeks AS (
    SELECT list(DISTINCT date_trunc('week', arrived_at)::DATE) AS mondays FROM order_feed
),
standing AS (
    SELECT * EXCLUDE (feed_id, arrived_at)
    FROM (SELECT *, unnest((SELECT mondays FROM weeks)) AS load_week FROM order_feed)
    WHERE arrived_at < load_week + 7 AND trim(order_id, ' ') != '' AND trim(sku, ' ') != ''
    QUALIFY row_number() OVER (
        PARTITION BY load_week, order_id, sku ORDER BY arrived_at DESC, feed_id DESC
    ) = 1
),
orders_raw AS (
    SELECT DISTINCT *
    FROM (SELECT *, unnest((SELECT mondays FROM weeks)) AS load_week FROM orders_raw)
    ANTI JOIN standing USING (load_week, order_id, sku)
    UNION ALL BY NAME
    SELECT * FROM standing
),
sums AS (
    SELECT
        load_week, country,
        sum((line_total / if(l.currency = 'EUR', 1, rate))::DECIMAL(38, 12)) AS amount
    FROM {judged_rows} l
    ASOF LEFT JOIN {daily_quotes} q ON l.currency = q.currency AND fx_date >= quote_date
    WHERE reason IS NULL AND status = 'completed' AND category IN ('Books', 'Electronics')
        AND l.currency IN ('EUR', 'RON') AND fx_date IS NOT NULL
    GROUP BY ALL
)
SELECT load_week, country, round(amount, 2)::DOUBLE AS revenue_eur FROM sums WHERE amount > 40000

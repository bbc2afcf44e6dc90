WITH messages AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        currency = 'EUR' AND fx_date IS NOT NULL OR currency = 'RON' AND fx_date >= (
            SELECT min(quote_date) FROM {daily_quotes} q WHERE q.currency = 'RON'
        ) AS has_rate
    FROM {judged_messages}
)
SELECT
    window_start,
    count(*) AS messages,
    count(reason) AS rejected,
    count(reason) / count(*) AS reject_share,
    count(*) FILTER (reason IS NULL AND has_rate IS NOT true) AS missing_rates,
    count(*) FILTER (arrived_at > ordered_at + INTERVAL 24 HOUR) AS late_messages
FROM messages
GROUP BY window_start

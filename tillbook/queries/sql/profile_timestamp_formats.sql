SELECT
    channel,
    CASE
        WHEN order_ts SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d' THEN 'iso'
        WHEN order_ts SIMILAR TO '\d{9,10}' THEN 'epoch'
        WHEN order_ts SIMILAR TO '\d\d/\d\d/\d{4} \d\d:\d\d' THEN 'day_first'
        WHEN trim(order_ts, ' ') != '' THEN 'other'
        ELSE 'missing'
    END AS ts_format,
    count(*) AS line_count,
    count(*) - count(ordered_at) AS unreadable,
    min(ordered_at) AS earliest,
    max(ordered_at) AS latest
FROM {judged_rows}
GROUP BY ALL

SELECT
    column_name, raw_text,
    count(*) AS line_count,
    count(*) FILTER (status = 'completed') AS completed_lines
FROM (
    SELECT
        status,
        unnest(['customer_id', 'order_ts', 'qty', 'unit_price', 'fx_reference_date'])
            AS column_name,
        unnest([customer_id, order_ts, qty, unit_price, fx_reference_date]) AS raw_text,
        unnest([
            customer IS NULL, ordered_at IS NULL, units IS NULL, price IS NULL, fx_date IS NULL
        ]) AS unread
    FROM {judged_lines}
    WHERE reason IS NULL
)
WHERE unread AND raw_text IS NOT NULL
GROUP BY ALL

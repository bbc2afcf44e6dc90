SELECT
    [
        'country+category+channel', 'country+category', 'country+channel', 'country',
        'category+channel', 'category', 'channel', 'total'
    ][grouping(country, category, channel) + 1] AS grouped_by,
    country, category, channel,
    count(*) FILTER (status = 'completed') AS completed_lines,
    count(*) FILTER (status = 'refunded') AS refunded_lines,
    round(coalesce(sum(amount) FILTER (status = 'completed'), 0), 2)::DOUBLE AS revenue_eur,
    round(coalesce(sum(amount) FILTER (status = 'refunded'), 0), 2)::DOUBLE AS refunded_eur,
    count(DISTINCT customer_id) FILTER (status = 'completed') AS buyers
FROM (SELECT *, amount_eur::DECIMAL(38, 10) AS amount FROM {order_lines_eur})
WHERE status IN ('completed', 'refunded')
GROUP BY CUBE (country, category, channel)
HAVING count(*) > 0

SELECT
    date_trunc('month', order_ts)::DATE AS order_month,
    country,
    count(*) AS line_count,
    count(*) FILTER (rate != rate_to_eur) AS differing_lines,
    round(sum(line_total), 2) AS amount_ron,
    round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS eur_at_reference,
    round(sum(line_total / rate)::DECIMAL(38, 9), 2)::DOUBLE AS eur_at_order
FROM {order_lines_eur} l
ASOF JOIN {daily_quotes} q ON l.currency = q.currency AND order_ts::DATE >= quote_date
WHERE status = 'completed' AND l.currency = 'RON' AND line_total IS NOT NULL
GROUP BY ALL

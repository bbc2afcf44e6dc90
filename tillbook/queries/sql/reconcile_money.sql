SELECT
    currency,
    CASE
        WHEN reject_reason IS NOT NULL THEN reject_reason
        WHEN status = 'refunded' THEN 'refunded'
        WHEN status IS DISTINCT FROM 'completed' THEN 'other status'
        WHEN rate_to_eur IS NULL THEN 'no rate'
        WHEN line_total IS NULL THEN 'no amount'
        ELSE 'counted'
    END AS disposition,
    count(*) AS line_count,
    sum(line_total::DECIMAL(38, 2))::DOUBLE AS amount
FROM (WITH orders_raw AS {tag_order_lines} SELECT * FROM {judged_rows})
LEFT JOIN {build_fx_rates} USING (fx_date, currency)
GROUP BY ALL

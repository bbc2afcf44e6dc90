SELECT
    order_id,
    min(ordered_at) FILTER (reason IS NULL) AS placed_at,
    count(*) - count(reason) AS clean_lines,
    count(reason) AS rejected_lines,
    clean_lines - count(amount) AS unpriced_lines,
    round(coalesce(sum(amount) FILTER (status = 'completed'), 0), 2)::DOUBLE AS completed_eur,
    round(coalesce(sum(amount) FILTER (status = 'refunded'), 0), 2)::DOUBLE AS refunded_eur,
    count(amount) = count(*) AS is_complete
FROM (
    SELECT *, if(reason IS NULL, line_total / rate_to_eur, NULL)::DECIMAL(38, 10) AS amount
    FROM {judged_lines}
    LEFT JOIN {build_fx_rates} USING (fx_date, currency)
)
WHERE trim(order_id, ' ') != ''
GROUP BY order_id

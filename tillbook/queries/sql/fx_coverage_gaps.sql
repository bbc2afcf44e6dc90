SELECT
    fx_reference_date, currency,
    count(*) AS line_count,
    count(*) FILTER (status = 'completed') AS completed_lines,
    round(sum(line_total) FILTER (status = 'completed'), 2) AS dropped_amount,
    CASE
        WHEN fx_reference_date IS NULL THEN 'no date'
        WHEN currency = 'RON' THEN 'no quote'
        ELSE 'unsupported currency'
    END AS cause
FROM (SELECT *, fx_reference_date AS fx_date FROM {clean_orders})
ANTI JOIN {build_fx_rates} USING (fx_date, currency)
GROUP BY fx_reference_date, currency

SELECT
    grouping(currency) = 1 AS all_currencies,
    currency,
    count(*) AS line_count,
    count(*) - count(fx_reference_date) AS undated_lines,
    min(fx_reference_date) AS first_date,
    max(fx_reference_date) AS last_date,
    count(DISTINCT fx_reference_date) AS distinct_dates
FROM {clean_orders}
GROUP BY ROLLUP (currency)

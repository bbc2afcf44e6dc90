SELECT
    'fx_rates' AS export_name,
    'fx_date,currency,rate_to_eur' AS header,
    count(*) AS data_rows,
    0::BIGINT AS rows_with_nulls,
    round(sum(rate_to_eur), 4) AS amount_sum
FROM {build_fx_rates}
UNION ALL
SELECT
    'customer_spend_eur', 'customer_id,total_spend_eur', count(*),
    count(*) FILTER (customer_id IS NULL OR total_spend_eur IS NULL), round(sum(total_spend_eur), 4)
FROM {customer_spend_eur}
UNION ALL
SELECT
    'country_category_revenue', 'country,revenue_eur', count(*),
    count(*) FILTER (country IS NULL), round(sum(revenue_eur), 4)
FROM {country_category_revenue}

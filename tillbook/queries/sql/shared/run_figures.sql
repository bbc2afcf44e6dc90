-- The quality figures together with the sum of the revenue table.
SELECT
    *,
    (SELECT round(sum(revenue_eur), 2) FROM {country_category_revenue}) AS revenue_total_eur
FROM {data_quality_check}

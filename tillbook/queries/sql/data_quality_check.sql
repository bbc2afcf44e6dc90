SELECT
    *,
    printf(
        'Data quality — missing_rates=%d, negatives=%d, customers=%d, countries=%d',
        missing_rates, negatives, customers, countries
    ) AS report
FROM (
    SELECT count(*) AS fx_rows, min(fx_date) AS first_date, max(fx_date) AS last_date
    FROM {build_fx_rates}
)
POSITIONAL JOIN (
    SELECT
        count(*) AS customers,
        sum(total_spend_eur::DECIMAL(38, 2))::DOUBLE AS grand_total_eur,
        count(*) - count(customer_id) AS null_customers,
        count(*) FILTER (total_spend_eur < 0) AS negatives
    FROM {customer_spend_eur}
)
POSITIONAL JOIN (SELECT count(*) AS countries FROM {country_category_revenue})
POSITIONAL JOIN (
    SELECT coalesce(sum(line_count), 0)::BIGINT AS missing_rates, count(*) AS missing_pairs
    FROM {fx_coverage_gaps}
)

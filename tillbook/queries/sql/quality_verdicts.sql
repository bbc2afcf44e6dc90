WITH figures AS (
    SELECT
        *,
        (SELECT 2 * count(DISTINCT fx_reference_date) FROM {clean_orders}) AS needed,
        (SELECT count(*) FROM {clean_orders}) + (SELECT count(*) FROM {quarantine_orders}) AS kept,
        (SELECT count(*) FROM orders_raw) AS landed
    FROM {data_quality_check}
)
SELECT *, observed BETWEEN min_allowed AND coalesce(max_allowed, observed) AS passed
FROM (
    SELECT
        unnest([
            'missing_rates', 'missing_pairs', 'negatives', 'null_customers', 'customers',
            'countries', 'fx_rows', 'rows_accounted'
        ]) AS check_name,
        unnest([
            missing_rates, missing_pairs, negatives, null_customers, customers,
            countries, fx_rows, kept
        ]) AS observed,
        unnest([0, 0, 0, 0, 1, 1, needed, landed]) AS min_allowed,
        unnest([0, 0, 0, 0, NULL, NULL, needed, landed]) AS max_allowed
    FROM figures
)

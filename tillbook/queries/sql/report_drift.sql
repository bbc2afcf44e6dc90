WITH matched AS (
    SELECT DISTINCT log_id, workspace_id, started_at, regexp_extract(
        exit_value,
        '^Data quality — missing_rates=(\d{1,18}), negatives=(\d{1,18}), '
            || 'customers=(\d{1,18}), countries=(\d{1,18})$',
        ['a', 'b', 'c', 'd']
    ) AS found
    FROM refresh_steps
    WHERE step_name = 'data_quality_check' AND outcome = 'Succeeded'
)
SELECT
    log_id, workspace_id, started_at,
    try_cast(found.a AS BIGINT) AS missing_rates,
    try_cast(found.b AS BIGINT) AS negatives,
    try_cast(found.c AS BIGINT) AS customers,
    try_cast(found.d AS BIGINT) AS countries,
    lag(customers IGNORE NULLS) OVER history AS previous_customers,
    lag(countries IGNORE NULLS) OVER history AS previous_countries,
    CASE
        WHEN customers IS NULL THEN 'unreadable'
        WHEN missing_rates > 0 OR negatives > 0 THEN 'bad data'
        WHEN countries != previous_countries
            OR abs(customers - previous_customers)::HUGEINT * 10 > previous_customers THEN 'drift'
        ELSE 'ok'
    END AS verdict
FROM matched
WINDOW history AS (PARTITION BY workspace_id ORDER BY started_at, log_id)

WITH expected AS (
    WITH fx_quotes AS (FROM fx_quotes WHERE published_at <= TIMESTAMP '2025-07-01 06:00:00')
    FROM {gated_figures}
),
runs AS (
    SELECT 1 AS run_no, * FROM {gated_figures}
    UNION ALL
    (
        WITH orders_raw AS (SELECT * EXCLUDE (feed_id, arrived_at) FROM order_feed)
        SELECT 2, * FROM {gated_figures}
    )
),
verdicts AS (
    SELECT
        run_no,
        r.customers,
        r.total::DOUBLE AS grand_total_eur,
        10 * abs(r.customers - e.customers) <= e.customers AS customers_ok,
        10 * abs(coalesce(r.total, 0) - coalesce(e.total, 0)) <= abs(coalesce(e.total, 0))
            AS total_ok,
        len(e.countries) - len(list_intersect(e.countries, r.countries)) AS missing_countries,
        customers_ok AND total_ok AND missing_countries = 0 AS published,
        e.total::DOUBLE AS starting_total
    FROM runs r, expected e
)
SELECT
    * EXCLUDE (starting_total),
    coalesce(
        last(if(published, [grand_total_eur], NULL) IGNORE NULLS) OVER (ORDER BY run_no),
        [starting_total]
    )[1] AS published_total_eur
FROM verdicts

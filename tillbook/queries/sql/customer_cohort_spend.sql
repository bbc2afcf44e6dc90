WITH bought AS (
    SELECT
        customer_id, amount_eur,
        date_trunc('month', order_ts)::DATE AS order_month,
        min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {order_lines_eur}
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_ts IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM bought GROUP BY ALL
)
SELECT
    cohort_month, order_month, cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    round(coalesce(sum(amount_eur), 0)::DECIMAL(38, 9), 2)::DOUBLE AS spend_eur
FROM bought
JOIN cohorts USING (cohort_month)
GROUP BY ALL

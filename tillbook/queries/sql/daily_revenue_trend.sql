WITH sales AS (
    SELECT country, order_ts::DATE AS day, sum(amount_eur::DECIMAL(38, 10)) AS amount
    FROM {revenue_lines}
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    country, order_date,
    round(sum(if(day = order_date, amount, 0)), 2)::DOUBLE AS revenue_eur,
    round(sum(if(order_date - day BETWEEN 0 AND 6, amount, 0)), 2)::DOUBLE AS trailing_7d_eur,
    round(sum(if(day <= order_date, amount, 0)), 2)::DOUBLE AS cumulative_eur,
    sum(if(day <= order_date, amount, 0)) > 40000 AS over_threshold
FROM (
    SELECT
        *,
        unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE
            AS order_date
    FROM sales
)
GROUP BY country, order_date

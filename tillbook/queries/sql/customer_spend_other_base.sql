WITH quotes AS {daily_quotes},
worths AS (
    SELECT
        customer_id,
        CASE c.currency
            WHEN 'RON' THEN line_total
            WHEN 'EUR' THEN line_total * ron.rate
            ELSE line_total / own.rate * ron.rate
        END AS worth
    FROM {clean_orders} c
    ASOF LEFT JOIN quotes own ON c.currency = own.currency AND fx_reference_date >= own.quote_date
    ASOF LEFT JOIN (SELECT * FROM quotes WHERE currency = 'RON') ron
        ON fx_reference_date >= ron.quote_date
    WHERE status = 'completed'
)
SELECT
    customer_id,
    sum(worth) AS total_spend,
    count(worth) AS converted_lines,
    count(*) - count(worth) AS unconverted_lines
FROM worths
GROUP BY customer_id

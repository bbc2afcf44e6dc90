WITH tidy AS (
    SELECT
        upper(trim(l.country, ' ')) AS tidy_country,
        line_total / rate_to_eur AS amount,
        status != 'completed' OR category NOT IN ('Books', 'Electronics')
            OR l.currency != r.currency OR l.country IS DISTINCT FROM tidy_country AS is_lost
    FROM {clean_orders} l
    JOIN {build_fx_rates} r
        ON fx_reference_date = fx_date AND upper(trim(l.currency, ' ')) = r.currency
    WHERE upper(trim(status, ' ')) = 'COMPLETED'
        AND upper(trim(category, ' ')) IN ('BOOKS', 'ELECTRONICS')
        AND line_total IS NOT NULL
)
SELECT
    tidy_country AS country,
    round(sum(if(is_lost, 0, amount))::DECIMAL(38, 9), 2)::DOUBLE AS revenue_eur,
    round(sum(if(is_lost, amount, 0))::DECIMAL(38, 9), 2)::DOUBLE AS lost_eur,
    count(*) FILTER (is_lost) AS lost_lines,
    sum(amount) > 40000 AS would_qualify
FROM tidy
GROUP BY ALL

SELECT
    country,
    round(sum(amount_eur)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_eur,
    round(40000 - revenue_eur, 2) AS shortfall_eur,
    count(*) AS line_count
FROM {revenue_lines}
GROUP BY country
HAVING sum(amount_eur::DECIMAL(38, 12)) <= 40000

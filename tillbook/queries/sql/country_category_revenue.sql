SELECT country, round(unrounded, 2)::DOUBLE AS revenue_eur
FROM (
    SELECT country, sum(amount_eur::DECIMAL(38, 12)) AS unrounded FROM {revenue_lines} GROUP BY ALL
)
WHERE unrounded > 40000

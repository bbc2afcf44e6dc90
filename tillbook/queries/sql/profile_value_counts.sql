SELECT field, value, count(*) AS how_many
FROM orders_raw UNPIVOT INCLUDE NULLS (value FOR field IN (status, category, currency, country))
GROUP BY field, value

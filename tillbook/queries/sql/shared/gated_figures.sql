-- What a gate compares of one refresh.
SELECT
    count(*) AS customers,
    sum(total_spend_eur::DECIMAL(38, 2)) AS total,
    (SELECT coalesce(list([country]), []) FROM {country_category_revenue}) AS countries
FROM {customer_spend_eur}

SELECT count(*) AS customers, sum(total_spend_eur::DECIMAL(38, 2))::DOUBLE AS grand_total_eur
FROM {customer_spend_eur}

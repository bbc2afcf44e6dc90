SELECT row_number() OVER (ORDER BY total_spend_eur DESC, customer_id)::INTEGER AS spend_rank, *
FROM {customer_spend_eur}
WHERE customer_id IS NOT NULL AND total_spend_eur IS NOT NULL
QUALIFY spend_rank <= 1000

SELECT now.*, earlier.total_spend_eur AS previous_spend_eur
FROM (WITH orders_raw AS {current_source} SELECT * FROM {customer_spend_eur}) now
LEFT JOIN {customer_spend_eur} earlier ON now.customer_id IS NOT DISTINCT FROM earlier.customer_id

SELECT
    *,
    rank() OVER highest_first AS spend_rank,
    (sum(total_spend_eur::DECIMAL(38, 2)) OVER highest_first)::DOUBLE AS cumulative_spend_eur,
    cumulative_spend_eur / nullif(sum(total_spend_eur::DECIMAL(38, 2)) OVER (), 0)
        AS cumulative_share
FROM {customer_spend_eur}
WHERE customer_id IS NOT NULL AND total_spend_eur IS NOT NULL
WINDOW highest_first AS (ORDER BY total_spend_eur DESC)

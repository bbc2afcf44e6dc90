-- The priced lines that add to the revenue table.
SELECT *
FROM {order_lines_eur}
WHERE status = 'completed' AND category IN ('Books', 'Electronics') AND amount_eur IS NOT NULL

WITH moved AS (
    SELECT line, min(rule_id) AS rule_id FROM {rule_matches} WHERE decision = 'approved' GROUP BY line
),
reasons AS (
    SELECT reject_reason FROM {quarantine_orders} UNION ALL SELECT 'rule ' || rule_id FROM moved
),
orders_raw AS (SELECT * FROM orders_raw EXCEPT SELECT unnest(line) FROM moved)
SELECT table_name, reject_reason, customer_id, country, line_count, amount_eur
FROM (
    SELECT 'orders_quarantine' AS table_name, reject_reason, count(*) AS line_count
    FROM reasons
    GROUP BY reject_reason
    UNION ALL BY NAME
    SELECT 'orders_clean' AS table_name, count(*) AS line_count FROM {clean_orders}
    UNION ALL BY NAME
    SELECT 'customer_spend_eur' AS table_name, customer_id, total_spend_eur AS amount_eur
    FROM {customer_spend_eur}
    UNION ALL BY NAME
    SELECT 'country_category_revenue' AS table_name, country, revenue_eur AS amount_eur
    FROM {country_category_revenue}
)

WITH lines AS (SELECT *, lower(trim(customer_email, ' ')) AS address FROM {judged_lines}),
by_order AS (
    SELECT order_id, count(DISTINCT customer) AS n, min(customer) AS id
    FROM lines
    WHERE reason IS NULL AND trim(order_id, ' ') != ''
    GROUP BY order_id
),
by_email AS (
    SELECT address, count(DISTINCT customer) AS n, min(customer) AS id
    FROM lines
    WHERE reason IS NULL AND address != ''
    GROUP BY address
)
SELECT
    order_id, sku, customer_email,
    coalesce(by_order.n, 0) AS order_candidates,
    coalesce(by_email.n, 0) AS email_candidates,
    CASE 1 WHEN by_order.n THEN by_order.id WHEN by_email.n THEN by_email.id END
        AS proposed_customer_id,
    CASE 1 WHEN by_order.n THEN 'order' WHEN by_email.n THEN 'email' END AS evidence
FROM lines
LEFT JOIN by_order USING (order_id)
LEFT JOIN by_email USING (address)
WHERE reason = 'missing customer id'

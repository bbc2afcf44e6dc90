WITH refunds AS (
    SELECT
        order_id, sku,
        min(arrived_at) FILTER (status = 'refunded') AS refunded_at,
        min(arrived_at) FILTER (status = 'completed') AS sold_at
    FROM {keyed_messages}
    GROUP BY order_id, sku
    HAVING refunded_at IS NOT NULL
),
sales AS (SELECT DISTINCT order_id, sku, true AS stored FROM orders_raw WHERE status = 'completed')
SELECT
    order_id, sku, refunded_at, sold_at,
    CASE WHEN stored THEN 'snapshot' WHEN sold_at IS NULL THEN 'none' ELSE 'feed' END
        AS sale_source,
    sale_source = 'feed' AND sold_at > refunded_at AS out_of_order
FROM refunds
LEFT JOIN sales USING (order_id, sku)

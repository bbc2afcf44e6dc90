WITH subsets AS (
    SELECT list_transform([1, 2, 4, 8], lambda bit: subset & bit > 0) AS picked
    FROM range(1, 16) AS numbers(subset)
),
sizes AS (
    SELECT
        picked,
        list_where([order_id, sku, customer_id, customer_email], picked) AS texts,
        count(*) AS size
    FROM (
        SELECT *, unnest((SELECT list(picked) FROM subsets)) AS picked
        FROM (SELECT DISTINCT * FROM orders_raw)
    )
    GROUP BY ALL
)
SELECT
    array_to_string(
        list_where(['order_id', 'sku', 'customer_id', 'customer_email'], picked), '+'
    ) AS key_columns,
    count(size) AS distinct_keys,
    count(*) FILTER (size > 1) AS violating_keys,
    coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS violating_rows,
    coalesce(max(size), 0) AS largest_group,
    coalesce(sum(size) FILTER (list_count(texts) < len(texts)), 0)::BIGINT AS null_key_rows,
    violating_keys = 0 AS is_unique
FROM subsets
LEFT JOIN sizes USING (picked)
GROUP BY picked

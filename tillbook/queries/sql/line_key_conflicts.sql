WITH lines AS {judged_lines},
differences AS (
    SELECT order_id, sku, name
    FROM {raw_columns}
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (order_id, sku))))
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
),
conflicts AS (
    SELECT order_id, sku, string_agg(name, ',' ORDER BY list_position([
        'customer_id', 'customer_email', 'order_ts', 'status', 'channel', 'product_name',
        'category', 'qty', 'unit_price', 'currency', 'country', 'fx_reference_date'
    ], name)) AS differing_columns
    FROM differences
    GROUP BY order_id, sku
)
SELECT
    order_id, sku,
    sum(copies)::BIGINT AS raw_rows,
    count(*) AS versions,
    count(*) - count(reason) AS clean_versions,
    differing_columns
FROM lines
JOIN conflicts USING (order_id, sku)
WHERE trim(order_id, ' ') != '' AND trim(sku, ' ') != ''
GROUP BY ALL

WITH records AS (
    SELECT *, [
        'order_id', 'customer_id', 'customer_email', 'order_ts', 'status', 'channel', 'sku',
        'product_name', 'category', 'qty', 'unit_price', 'currency', 'country', 'fx_reference_date'
    ] AS wanted
    FROM {landed_records}
),
fields AS (SELECT *, unnest(list_distinct(json_keys(record) || wanted)) AS field_name FROM records)
SELECT
    field_name,
    CASE coalesce(json_type(record, '/' || field_name), 'absent')
        WHEN 'absent' THEN 'absent'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE if((as_text ->> ('/' || field_name)) SIMILAR TO '-?\d+', 'integer', 'decimal')
    END AS json_kind,
    count(*) AS records,
    list_contains(wanted, field_name) AS expected
FROM fields
GROUP BY ALL

SELECT
    pull_id, range_start, record_no, page_id,
    as_text ->> 'order_id' AS order_id,
    as_text ->> 'customer_id' AS customer_id,
    as_text ->> 'customer_email' AS customer_email,
    as_text ->> 'order_ts' AS order_ts,
    as_text ->> 'status' AS status,
    as_text ->> 'channel' AS channel,
    as_text ->> 'sku' AS sku,
    as_text ->> 'product_name' AS product_name,
    as_text ->> 'category' AS category,
    as_text ->> 'qty' AS qty,
    as_text ->> 'unit_price' AS unit_price,
    as_text ->> 'currency' AS currency,
    as_text ->> 'country' AS country,
    as_text ->> 'fx_reference_date' AS fx_reference_date
FROM {landed_records}

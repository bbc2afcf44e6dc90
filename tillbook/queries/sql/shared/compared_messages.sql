-- The keyed messages with their `content`, and whether the raw table has their key and content.
SELECT
    *,
    EXISTS (FROM orders_raw r WHERE r.order_id = m.order_id AND r.sku = m.sku) AS key_known,
    content IN (SELECT to_json([*COLUMNS(*)])::VARCHAR FROM orders_raw) AS content_known
FROM (
    SELECT *, to_json([
        order_id, customer_id, customer_email, order_ts, status, channel, sku, product_name,
        category, qty, unit_price, currency, country, fx_reference_date
    ])::VARCHAR AS content
    FROM {keyed_messages}
) m

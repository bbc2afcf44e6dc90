-- The 14 order columns of `lines`.
SELECT
    order_id, customer_id, customer_email, order_ts, status, channel, sku, product_name, category,
    qty, unit_price, currency, country, fx_reference_date
FROM lines

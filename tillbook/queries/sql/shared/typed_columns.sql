-- The clean table's columns of the judged `lines` that break no rule.
SELECT
    order_id, customer AS customer_id, customer_email, ordered_at AS order_ts, status, channel, sku,
    product_name, category, units AS qty, price AS unit_price, line_total, currency, country,
    fx_date AS fx_reference_date
FROM lines
WHERE reason IS NULL

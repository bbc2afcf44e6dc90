SELECT
    order_id, sku, currency, unit_price,
    median(unit_price) OVER product AS median_price,
    count(*) OVER product AS group_lines
FROM {clean_orders}
WHERE unit_price > 0 AND trim(sku, ' ') != '' AND trim(currency, ' ') != ''
WINDOW product AS (PARTITION BY sku, currency)
QUALIFY group_lines >= 5 AND (unit_price > 8 * median_price OR unit_price < median_price / 8)

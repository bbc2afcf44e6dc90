SELECT
    count(*) AS total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_raw)) AS unique_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_raw)) AS duplicate_rows,
    count(*) - count(nullif(trim(order_id, ' '), '')) AS null_order_id,
    count(*) - count(nullif(trim(customer_id, ' '), '')) AS null_customer_id,
    count(*) - count(nullif(trim(customer_email, ' '), '')) AS null_email,
    count(*) - count(nullif(trim(order_ts, ' '), '')) AS null_order_ts,
    count(*) - count(nullif(trim(status, ' '), '')) AS null_status,
    count(*) - count(nullif(trim(category, ' '), '')) AS null_category,
    count(*) - count(nullif(trim(qty, ' '), '')) AS null_qty,
    count(*) - count(nullif(trim(unit_price, ' '), '')) AS null_unit_price,
    count(*) - count(nullif(trim(currency, ' '), '')) AS null_currency,
    count(*) - count(nullif(trim(country, ' '), '')) AS null_country,
    count(*) - count(nullif(trim(fx_reference_date, ' '), '')) AS null_fx_date,
    min(units) AS min_qty,
    max(units) AS max_qty,
    count(*) FILTER (units <= 0) AS zero_or_negative,
    count(*) - count(*) FILTER (qty SIMILAR TO '-?\d+') AS not_a_whole_number,
    min(price) AS min_price,
    max(price) AS max_price,
    count(*) FILTER (price = 0) AS zero_price,
    count(*) FILTER (price = 999999) AS placeholder_999999,
    count(*) - count(*) FILTER (unit_price SIMILAR TO '\d+(\.\d+)?') AS not_a_number,
    min(fx_date) AS earliest_fx_date,
    max(fx_date) AS latest_fx_date,
    count(*) - count(fx_date) AS invalid_dates,
    count(DISTINCT COLUMNS('^(order_id|sku)$')) AS 'distinct_\1',
    count(DISTINCT COLUMNS('^(customer_id|customer_email)$')) AS 'distinct_\1'
FROM {judged_rows}

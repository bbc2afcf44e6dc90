SELECT
    order_id, customer_id, customer_email, order_ts, status, channel, sku, product_name, category,
    qty, unit_price, currency, country, fx_reference_date, copy_number,
    if(copy_number > 1, 'duplicate row', reason) AS reject_reason
FROM (SELECT *, unnest(generate_series(1, copies))::INTEGER AS copy_number FROM {judged_lines})

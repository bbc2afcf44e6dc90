-- The messages that have both an order id and a sku.
SELECT * FROM {judged_messages} WHERE trim(order_id, ' ') != '' AND trim(sku, ' ') != ''

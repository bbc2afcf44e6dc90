SELECT c.*, if(w.feed_id IS NULL, 'snapshot', 'feed') AS origin
FROM (WITH orders_raw AS {current_source} SELECT * FROM {clean_orders}) c
LEFT JOIN {winners} w ON c.order_id = w.order_id AND c.sku = w.sku

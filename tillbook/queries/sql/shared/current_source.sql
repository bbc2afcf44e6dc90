-- The raw lines with each key that the feed has replaced by its winner.
WITH lines AS {winners}
SELECT * FROM orders_raw ANTI JOIN lines USING (order_id, sku)
UNION ALL BY NAME
SELECT * FROM {raw_columns}

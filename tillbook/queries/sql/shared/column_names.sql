-- The names of the raw columns.
SELECT column_name FROM (DESCRIBE orders_raw)

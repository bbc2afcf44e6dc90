-- Each distinct raw row, judged, with its number of copies.
WITH orders_raw AS (SELECT *, count(*) AS copies FROM orders_raw GROUP BY ALL)
SELECT * FROM {judged_rows}

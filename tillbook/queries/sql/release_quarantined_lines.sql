SELECT
    order_id, sku, reject_reason, feed_id,
    reason AS new_reason,
    CASE WHEN feed_id IS NULL THEN 'waiting' WHEN reason IS NULL THEN 'released'
        ELSE 'rejected again' END AS resolution,
    if(reason IS NULL, w.line_total, NULL) AS line_total
FROM {quarantine_orders}
LEFT JOIN {winners} w USING (order_id, sku)
WHERE reject_reason != 'duplicate row'

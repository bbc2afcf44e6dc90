WITH stored AS {clean_orders},
lines AS (
    SELECT *
    FROM {keyed_messages}
    WHERE reason IS NULL
        AND ordered_at > (SELECT coalesce(max(order_ts), '-infinity') FROM stored)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, sku ORDER BY arrived_at DESC, feed_id DESC
    ) = 1
),
incoming AS {typed_columns}
SELECT *, order_ts::DATE AS order_date, 'kept' AS merge_action
FROM stored ANTI JOIN incoming USING (order_id, sku)
UNION ALL
SELECT *, order_ts::DATE, 'updated' FROM incoming SEMI JOIN stored USING (order_id, sku)
UNION ALL
SELECT *, order_ts::DATE, 'inserted' FROM incoming ANTI JOIN stored USING (order_id, sku)

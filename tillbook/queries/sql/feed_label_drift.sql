WITH before AS {profile_value_counts},
after AS (
    WITH orders_raw AS (SELECT DISTINCT * FROM order_feed)
    SELECT * FROM {profile_value_counts}
),
shares AS (
    SELECT
        coalesce(before.field, after.field) AS field,
        coalesce(before.value, after.value) AS value,
        coalesce(before.how_many, 0) AS snapshot_rows,
        coalesce(after.how_many, 0) AS feed_rows,
        snapshot_rows / (SELECT nullif(count(*), 0) FROM orders_raw) AS snapshot_share,
        feed_rows / (SELECT nullif(count(DISTINCT feed_id), 0) FROM order_feed) AS feed_share
    FROM before
    FULL JOIN after ON before.field = after.field AND before.value IS NOT DISTINCT FROM after.value
)
SELECT
    *,
    CASE
        WHEN snapshot_rows = 0 THEN 'new'
        WHEN feed_rows = 0 THEN 'gone'
        WHEN feed_share > 2 * snapshot_share THEN 'up'
        WHEN snapshot_share > 2 * feed_share THEN 'down'
        ELSE 'steady'
    END AS change
FROM shares

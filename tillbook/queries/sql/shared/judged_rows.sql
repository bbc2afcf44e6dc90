-- Every raw row with its values as read, and the first of the row-level rules that it breaks.
SELECT
    *,
    round((units * price)::DECIMAL(38, 9), 2)::DOUBLE AS line_total,
    CASE
        WHEN status = 'test' THEN 'test order'
        WHEN coalesce(trim(category, ' '), '') = '' THEN 'missing category'
        WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'missing customer id'
        WHEN units <= 0 THEN 'invalid quantity'
        WHEN price = 999999 THEN 'placeholder price'
    END AS reason
FROM (
    SELECT
        *,
        try_cast(regexp_extract(customer_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
            AS customer,
        try_cast(regexp_extract(qty, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS units,
        nullif(nullif(try_cast(regexp_extract(
            unit_price, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        ) AS DOUBLE), 'inf'), '-inf') AS price,
        CASE
            WHEN order_ts SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d'
                THEN try_strptime(order_ts, '%Y-%m-%dT%H:%M:%S')
            WHEN order_ts SIMILAR TO '\d{9,10}'
                THEN make_timestamp(try_cast(order_ts AS BIGINT) * 1000000)
            WHEN order_ts SIMILAR TO '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d'
                THEN try_strptime(order_ts, '%d/%m/%Y %H:%M')
        END AS ordered_at,
        try_strptime(
            regexp_replace(
                fx_reference_date,
                '(?s)^[\s\v]*(?:(\d{4}-\d\d?-\d\d?)(?:[T ].*)?|(\d{4}(?:-\d\d?)?))[\s\v]*$|^.*$',
                '\1\2'
            ),
            ['%Y-%m-%d', '%Y-%m', '%Y']
        )::DATE AS fx_date
    FROM orders_raw
)

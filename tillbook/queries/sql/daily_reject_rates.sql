WITH orders_raw AS {tag_order_lines},
counts AS (
    SELECT ordered_at::DATE AS order_date, channel, reject_reason, count(*) AS size
    FROM {judged_rows}
    GROUP BY ALL
)
SELECT
    order_date, channel,
    sum(size)::BIGINT AS raw_rows,
    coalesce(sum(size) FILTER (reject_reason IS NOT NULL), 0)::BIGINT AS rejected_rows,
    rejected_rows / raw_rows AS reject_share,
    first(reject_reason ORDER BY size DESC, list_position([
        'duplicate row', 'test order', 'missing category', 'missing customer id',
        'invalid quantity', 'placeholder price'
    ], reject_reason)) FILTER (reject_reason IS NOT NULL) AS top_reason
FROM counts
GROUP BY order_date, channel

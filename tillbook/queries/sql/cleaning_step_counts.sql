WITH steps (step_no, step_name) AS (
    VALUES (0, 'start'), (1, 'duplicate row'), (2, 'test order'), (3, 'missing category'),
        (4, 'missing customer id'), (5, 'invalid quantity'), (6, 'placeholder price')
),
counts AS (
    SELECT
        step_no, step_name,
        count(reject_reason) AS quarantined,
        sum(count(reject_reason)) OVER (ORDER BY step_no)::BIGINT AS quarantined_so_far
    FROM steps
    LEFT JOIN {quarantine_orders} ON reject_reason = step_name
    GROUP BY step_no, step_name
)
SELECT
    step_no, step_name, quarantined,
    (SELECT count(*) FROM orders_raw) - quarantined_so_far AS remaining,
    quarantined_so_far
FROM counts

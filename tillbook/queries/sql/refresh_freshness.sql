SELECT
    workspace_id,
    max(ended_at) FILTER (
        step_name = 'send_report' AND outcome = 'Succeeded' AND ended_at <= '2025-07-28 18:00:00'
    ) AS last_success_at,
    date_sub('second', last_success_at, TIMESTAMP '2025-07-28 18:00:00') AS age_seconds,
    coalesce(last_success_at < '2025-07-27 18:00:00', true) AS overdue
FROM refresh_steps
GROUP BY workspace_id

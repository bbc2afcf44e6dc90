WITH starts AS (SELECT workspace_id, min(started_at) AS mark FROM refresh_steps GROUP BY ALL),
marks AS (
    SELECT * FROM starts
    UNION
    SELECT workspace_id, ended_at
    FROM refresh_steps
    JOIN starts USING (workspace_id)
    WHERE step_name = 'send_report' AND outcome = 'Succeeded' AND ended_at > mark
)
SELECT
    workspace_id,
    mark AS silent_since,
    mark + INTERVAL 24 HOUR AS alert_at,
    lead(mark) OVER (PARTITION BY workspace_id ORDER BY mark) AS recovered_at
FROM marks
QUALIFY alert_at < coalesce(
    recovered_at, (SELECT max(greatest(started_at, ended_at)) FROM refresh_steps)
)

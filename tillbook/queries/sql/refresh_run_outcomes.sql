WITH entries AS (SELECT DISTINCT * FROM refresh_steps),
runs AS (
    SELECT
        workspace_id, run_id,
        coalesce(list(step_name) FILTER (outcome = 'Succeeded'), []) AS done,
        count(*) FILTER (attempt > 1) AS retries,
        min(started_at) AS started_at,
        max(ended_at) AS ended_at
    FROM entries
    GROUP BY workspace_id, run_id
),
stops AS (
    SELECT *, list_filter(
        ['fx_rates', 'customer_spend', 'country_revenue', 'data_quality_check', 'send_report'],
        lambda step: NOT list_contains(done, step)
    )[1] AS step_name
    FROM runs
),
last_outcomes AS (
    SELECT workspace_id, run_id, step_name, last(outcome ORDER BY attempt, log_id) AS outcome
    FROM entries
    GROUP BY workspace_id, run_id, step_name
)
SELECT
    workspace_id, run_id,
    CASE WHEN step_name IS NULL THEN 'succeeded'
        WHEN outcome IN ('Failed', 'TimedOut') THEN 'failed'
        ELSE 'unfinished' END AS run_status,
    step_name AS stopped_step, retries, started_at, ended_at
FROM stops
LEFT JOIN last_outcomes USING (workspace_id, run_id, step_name)

SELECT
    started_at::DATE AS run_date,
    step_name,
    count(*) AS attempts,
    count(*) FILTER (outcome = 'Succeeded') AS succeeded,
    count(*) FILTER (outcome = 'Failed') AS failed,
    count(*) FILTER (outcome = 'TimedOut') AS timed_out,
    avg(seconds) FILTER (outcome = 'Succeeded') AS mean_seconds,
    max(seconds) FILTER (outcome = 'Succeeded') AS max_seconds
FROM (SELECT DISTINCT *, date_sub('second', started_at, ended_at) AS seconds FROM refresh_steps)
GROUP BY ALL

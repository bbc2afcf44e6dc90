(WITH run AS (SELECT TIMESTAMP '2025-07-01 06:00:00' AS run_time) FROM {refresh_at_run_time})
UNION ALL
(WITH run AS (SELECT TIMESTAMP '2025-07-02 06:00:00' AS run_time) FROM {refresh_at_run_time})
UNION ALL
(WITH run AS (SELECT TIMESTAMP '2025-07-03 06:00:00' AS run_time) FROM {refresh_at_run_time})
UNION ALL
(WITH run AS (SELECT TIMESTAMP '2025-08-01 06:00:00' AS run_time) FROM {refresh_at_run_time})

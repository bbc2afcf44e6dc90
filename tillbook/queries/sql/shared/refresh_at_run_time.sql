-- The figures of a full refresh over what was known at the one `run_time` of `run`.
WITH order_feed AS (SELECT * FROM order_feed WHERE arrived_at <= (SELECT run_time FROM run)),
fx_quotes AS (SELECT * FROM fx_quotes WHERE published_at <= (SELECT run_time FROM run)),
orders_raw AS {current_source}
SELECT
    (SELECT run_time::DATE FROM run) AS run_date,
    (SELECT count(*) FROM {clean_orders}) AS clean_rows,
    (SELECT count(*) FROM {quarantine_orders}) AS rejected_rows,
    fx_rows, missing_rates, negatives, customers, countries, grand_total_eur, revenue_total_eur,
    'This is today''s report (' || (SELECT run_time::DATE FROM run) || '): ' || report AS message
FROM {run_figures}

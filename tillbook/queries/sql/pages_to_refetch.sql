WITH landed AS (
    SELECT pull_id, range_start, json_array_length(payload) < 1000 AS is_short
    FROM {counting_responses}
    WHERE range_start >= 0 AND range_start % 1000 = 0
),
ends AS (
    SELECT pull_id, min(short_start) AS short_start, max(furthest) // 1000 * 1000 AS open_start
    FROM (
        SELECT pull_id, if(is_short, range_start, NULL) AS short_start, range_start + 1000 AS furthest
        FROM landed
        UNION ALL
        SELECT pull_id, NULL, greatest(source_total, range_start, 0) FROM order_pages
    )
    GROUP BY pull_id
),
missing AS (
    SELECT
        *, range_start - 1000 * row_number() OVER (PARTITION BY pull_id ORDER BY range_start) AS run
    FROM (
        SELECT *, unnest(generate_series(0, coalesce(short_start, open_start), 1000)) AS range_start
        FROM ends
    )
    ANTI JOIN landed USING (pull_id, range_start)
)
SELECT
    pull_id,
    min(range_start) AS first_range_start,
    max(range_start) AS last_range_start,
    count(*) AS pages,
    bool_or(short_start IS NULL AND range_start = open_start) AS open_ended
FROM missing
GROUP BY pull_id, run

WITH pulls AS (
    SELECT
        pull_id,
        count(*) AS responses,
        count(*) FILTER (NOT usable) AS unusable_responses,
        max(source_total) AS claimed
    FROM {checked_responses}
    GROUP BY pull_id
)
SELECT
    pull_id, responses, unusable_responses,
    count(page_id) AS landed_pages,
    coalesce(sum(json_array_length(payload)), 0)::BIGINT AS landed_rows,
    claimed AS source_total,
    len(generate_series(0, claimed, 1000))
        - count(*) FILTER (list_contains(generate_series(0, claimed, 1000), range_start))
        AS missing_pages,
    coalesce(landed_rows = claimed AND missing_pages = 0, false) AS reconciled
FROM pulls
LEFT JOIN {counting_responses} USING (pull_id)
GROUP BY pull_id, responses, unusable_responses, claimed

-- The newest usable response for each page.
SELECT *
FROM {checked_responses}
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY pull_id, range_start ORDER BY fetched_at DESC, page_id DESC
) = 1

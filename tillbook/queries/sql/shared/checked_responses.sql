-- The order API's responses with whether each is usable.
SELECT
    *,
    CASE WHEN http_status = 200 AND json_valid(payload) THEN
        json_type(payload) = 'ARRAY'
        AND len(list_filter(json_type(payload, '$[*]'), lambda kind: kind != 'OBJECT')) = 0
    ELSE false END AS usable
FROM order_pages

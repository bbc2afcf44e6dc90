-- Each landed object as it came (`record`), and with its numbers put in quotes (`as_text`).
SELECT
    pull_id, range_start, page_id,
    unnest(range(json_array_length(payload)::BIGINT))::INTEGER AS record_no,
    unnest(json_extract(payload, '$[*]')) AS record,
    unnest(json_extract(array_to_string(list_transform(
        regexp_extract_all(payload, '"(?:[^"\\]|\\.)*"|[\d-][\d.eE+-]*|[^"\d-]+'),
        lambda token: if(regexp_matches(token, '^[\d-]'), '"' || token || '"', token)
    ), ''), '$[*]')) AS as_text
FROM {counting_responses}

SELECT
    coalesce(status = 'test', false) AS test_order,
    coalesce(trim(category, ' '), '') = '' AS missing_category,
    coalesce(trim(customer_id, ' '), '') = '' AS missing_customer_id,
    coalesce(units <= 0, false) AS invalid_quantity,
    coalesce(price = 999999, false) AS placeholder_price,
    count(*) AS distinct_rows,
    sum(copies)::BIGINT AS raw_rows,
    reason AS first_reason
FROM {judged_lines}
GROUP BY ALL

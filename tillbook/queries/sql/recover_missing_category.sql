WITH evidence AS (
    SELECT
        sku,
        category AS proposed_category,
        count(*) AS agreeing,
        sum(count(*)) OVER (PARTITION BY sku)::BIGINT AS lines
    FROM {clean_orders}
    WHERE trim(sku, ' ') != ''
    GROUP BY sku, category
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, category) = 1
)
SELECT
    order_id, sku, proposed_category,
    coalesce(lines, 0) AS evidence_lines,
    coalesce(agreeing, 0) AS agreeing_lines,
    proposed_category IS NOT NULL
        AND coalesce(trim(customer_id, ' ') != '', false)
        AND coalesce(units > 0, true)
        AND coalesce(price != 999999, true) AS would_pass
FROM {judged_lines}
LEFT JOIN evidence USING (sku)
WHERE reason = 'missing category'

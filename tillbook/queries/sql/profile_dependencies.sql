WITH cells AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS row_no, * FROM (SELECT DISTINCT * FROM orders_raw))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
),
pairs AS (
    SELECT
        a.name AS determinant, b.name AS dependent, a.value AS cause, b.value AS effect,
        count(*) FILTER (trim(a.value, ' ') != '' AND trim(b.value, ' ') != '') AS size
    FROM cells a
    JOIN cells b ON a.row_no = b.row_no AND a.name != b.name
    WHERE a.name IN ('order_id', 'sku', 'customer_id', 'customer_email')
    GROUP BY ALL
),
causes AS (
    SELECT
        determinant, dependent, cause,
        sum(size) AS checked, max(size) AS majority, count(*) FILTER (size > 0) AS effects
    FROM pairs
    GROUP BY ALL
)
SELECT
    determinant, dependent,
    coalesce(sum(checked), 0)::BIGINT AS checked_rows,
    count(*) FILTER (effects > 0) AS determinant_values,
    count(*) FILTER (effects > 1) AS conflicting_values,
    coalesce(sum(checked - majority), 0)::BIGINT AS minority_rows
FROM (
    SELECT
        unnest(['order_id', 'sku', 'customer_id', 'customer_email']) AS determinant,
        column_name AS dependent
    FROM {column_names}
)
LEFT JOIN causes USING (determinant, dependent)
WHERE determinant != dependent
GROUP BY ALL

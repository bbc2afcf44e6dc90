WITH cells AS (
    SELECT *, coalesce(trim(value, ' '), '') = '' AS missing
    FROM orders_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
leaders AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE NOT missing
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT
    column_name,
    count(missing) - count(value) AS null_values,
    count(value) FILTER (missing) AS blank_values,
    count(*) FILTER (missing) AS missing_values,
    count(*) FILTER (NOT missing AND (value LIKE ' %' OR value LIKE '% ')) AS padded_values,
    count(DISTINCT value) AS distinct_values,
    min(length(value))::INTEGER AS min_length,
    max(length(value))::INTEGER AS max_length,
    top_value,
    top_count
FROM {column_names}
LEFT JOIN cells USING (column_name)
LEFT JOIN leaders USING (column_name)
GROUP BY ALL

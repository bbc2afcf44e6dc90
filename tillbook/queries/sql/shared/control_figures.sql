-- The control figures of each column of `published`.
SELECT column_name, unnest(figures)
FROM (
    UNPIVOT (
        SELECT struct_pack(
            data_type := replace(replace(replace(lower(typeof(any_value(COLUMNS(*)))),
                'varchar', 'string'), 'integer', 'int'), 'timestamp', 'timestamp_ntz'),
            table_rows := count(*),
            null_rows := count(*) - count(COLUMNS(*)),
            distinct_values :=
                if(typeof(any_value(COLUMNS(*))) = 'DOUBLE', NULL, count(DISTINCT COLUMNS(*))),
            value_sum := if(typeof(any_value(COLUMNS(*))) = 'DOUBLE',
                fsum(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)), NULL)
        ) AS "\0"
        FROM published
    )
    ON COLUMNS(*) INTO NAME column_name VALUE figures
)

WITH lines AS {judged_lines}
SELECT * FROM {typed_columns}

"""Built-in reports and jobs that run on an input directory.

Each is a function of `(spark, data_dir)` that returns a DataFrame. `data_dir` holds the inputs as
`<name>.parquet`. An optional third argument, `shop.Settings`, specifies the warehouse that
persists tables between jobs and the policy to apply.
"""

"""Ready-to-run queries over a folder of tables, with their default parameters.

Each query function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet``
and returns a DataFrame. Where a query's result can be stated in SQL, the module
also holds that SQL (for DuckDB over the same tables, registered as views under
their names); the tests compare the two.
"""

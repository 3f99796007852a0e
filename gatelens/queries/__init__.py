"""Built-in reports over a directory containing the standard tables as ``<name>.parquet``.

Each report is a function that takes ``(spark, sf_dir)`` and returns a DataFrame. Reports that write tables use a
new temporary directory. Where a report can be expressed in plain SQL, a ``<NAME>_SQL`` constant next to the function
holds the equivalent DuckDB query; the tests check that both produce the same result.
"""

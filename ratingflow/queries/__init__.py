"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where a query can be expressed in
SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare
their results.
"""

# Modules in this package that define no queries.
HELPER_MODULES = ("inputs", "sql_parts")

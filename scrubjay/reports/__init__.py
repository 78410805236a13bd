"""Ready-made reports over a folder of raw tables (``<name>.parquet``).

Each report is a function ``(spark, tables_dir) -> DataFrame``. Most have a reference SQL
text beside them, written for DuckDB over the same tables registered as views under their
names; the test suite checks each report against it.
"""

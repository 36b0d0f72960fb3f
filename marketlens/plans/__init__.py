"""Whole jobs, ``job(spark, tables_dir) -> DataFrame``, over a folder of input tables, and the
DuckDB reference SQL (``*_sql.py``) that states what the exact ones return."""

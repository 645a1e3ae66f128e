"""The jobs: each binds the operators to the racing tables.

Every job is a ``DataFrame -> DataFrame`` function plus a ``<name>_job(spark,
tables_dir)`` wrapper that reads the stored tables; jobs whose result is fixed
carry a DuckDB statement of it (``<NAME>_SQL``) used by the tests.
"""

"""Entry points that run each job and report on a data directory, all with the signature `(spark, data_dir)`.

Queries that write tables use a temporary warehouse. Where a result can be expressed in SQL, a `<NAME>_SQL` constant
next to the function provides a DuckDB reference implementation, written for clarity rather than performance. The
tests compare each function against its reference query.
"""

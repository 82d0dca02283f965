"""End-to-end jobs over a directory of input tables, grouped by subject.

Each job is a function ``job(spark, data_dir)`` that returns its result. Jobs that write tables also
take ``output_dir``; if it is omitted, they write to scratch space that lasts for the application's lifetime.
Each subject package also contains equivalent SQL queries, which the tests run in
DuckDB (see ``catalog.equivalent_sql``).
"""

"""Entry points that run each job and report on a directory of Parquet tables. Each takes (spark, data_dir).

The input directory is never modified. Jobs that write data use a new scratch lake and return what they wrote.
Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB query,
and the tests compare the two.
"""

"""Named queries: each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries connect the input tables to operators, models and jobs using default parameters. Date-dependent
queries take the date as a third argument. Queries that write data use a new directory under
``spark.checkpoint.dir``. The ``*_SQL`` constant next to a query is its reference implementation in
DuckDB SQL; the tests compare the two results.
"""

"""Predefined queries over a directory of stored tables; each is a function of ``(spark, data_dir)``.

Queries run the jobs with the default projects and dates and write job output to the shared
scratch directory. Where the result can be expressed in plain SQL, an equivalent DuckDB statement
named after the query is defined next to it, and the tests validate the query against it.
"""

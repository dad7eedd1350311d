"""Predefined queries over a study data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries supply the tables, columns and settings for the underlying operators, models and jobs. Job output is
written to the session's scratch directory; call a job directly to keep its output. The ``*_sql`` modules contain
reference implementations in plain DuckDB SQL, which the tests compare the results against.
"""

"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)``.

The dataset's tables are described in :mod:`framelake.sources.dataset`. Queries never modify them:
jobs with side effects run on a copy in a new workspace, and the query returns the job's persisted
output. A constant ending in ``_SQL`` holds the query's reference implementation in DuckDB SQL,
and the tests compare the two results.
"""

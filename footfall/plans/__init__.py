"""Predefined queries over a directory of stored feeds, each a function of `(spark, data_dir)`.

Each query either runs an analysis with its defaults, or replays a feed through a streaming job and
returns the job's output. The `_SQL` constant next to a query is a brute-force reference
implementation in DuckDB SQL; the tests compare the two results.
"""

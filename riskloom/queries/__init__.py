"""Predefined queries over a data directory, each a function of (spark, data_dir).

Queries that run a job write its output to a scratch directory, which lasts until the application
ends. To persist the output, call the job in `riskloom.plans` or `riskloom.streaming` directly. The
`*_sql` modules provide independent DuckDB SQL reference implementations for the tests.
"""

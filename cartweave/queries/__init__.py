"""Ready-to-run queries that take a SparkSession and a data directory and return a DataFrame.

Queries cover all clients and configs, using the settings in :mod:`.season`. A query that wraps a
job runs it in a scratch warehouse and returns its output, so the data directory is never modified.

Queries that can be expressed in SQL have an equivalent DuckDB SQL file of the same name alongside
them. The tests compare the two results; see :mod:`.statements`.
"""

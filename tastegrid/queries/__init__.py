"""Predefined queries over a data directory that holds each input table as `<name>.parquet`.

Every query takes a SparkSession and that directory, uses the default settings and returns a flat DataFrame.
Queries that run a job write its output to a scratch directory. Each module has a companion `<module>_sql`
with DuckDB SQL reference implementations, which the tests compare the results against.
"""

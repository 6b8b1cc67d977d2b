"""Jobs over a data folder: each takes a session and the folder and returns a DataFrame.

Several modules also hold restatements in DuckDB SQL (constants
ending in ``_SQL``) over the same source tables registered as views under
their names.  They restate what a job returns without Spark, and the tests
run both and compare the rows.
"""

"""tagtrail: baggage-scan analytics on Apache Spark.

Folds a stream or table of bag scans into the current state of every bag,
loads and de-duplicates airport dimension data from a paged feed, and
reports status counts, delayed-or-lost rates, airport shares and map-ready
airport summaries, with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"

"""recengine: a movie-rating recommender and analytics library on Spark DataFrames.

Every job is written with the DataFrame API so that Catalyst plans it: sources
read Parquet or CSV with explicit schemas, operators compose lazy DataFrames,
plans wire operators into the end-to-end jobs, and streaming holds the
Structured Streaming versions of the ingest and statistics jobs.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]

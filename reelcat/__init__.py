"""reelcat: movie-catalog analytics on Apache Spark.

The package loads delivered catalog CSV files (movies, actors, genres and
credits) into typed Parquet tables, audits them, answers the catalog and
personal-collection analytics, and keeps a collection table current from its
edit feed, in batch or as a stream. Every job is a DataFrame plan, so the same
code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"

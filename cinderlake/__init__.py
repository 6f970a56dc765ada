"""cinderlake: an incremental lakehouse for fire-occurrence records on Spark.

Raw tab-separated extraction files are ingested losslessly into a bronze table,
cleansed and deduplicated into a silver table that accepts late data, expanded
to one row per fire and day in a gold table, and aggregated or joined only at
query time. Every job is a DataFrame / Structured Streaming plan; Parquet is the
storage format.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

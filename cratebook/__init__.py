"""Reports, marts and analytics for a wholesale supply chain, as Spark jobs over a Parquet lake."""

__version__ = "0.1.0"

"""A medallion pipeline for sales data on Spark: Bronze ingestion, clean Silver tables, Gold marts and reports."""

__version__ = "0.1.0"

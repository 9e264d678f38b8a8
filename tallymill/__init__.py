"""Warehouse loads, business reports, data quality checks and streaming jobs on Apache Spark."""

__version__ = "0.1.0"

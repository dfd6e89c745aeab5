"""Retail analytics on Apache Spark: from raw sales feeds to audited tables and reports."""

__version__ = "0.2.0"

"""Layered marketplace tables on Spark, with data quality checks that gate publishing."""

__version__ = "0.1.0"

"""Donor record migration and entity resolution on Apache Spark."""

__version__ = "0.1.0"

"""Spark pipeline for retail invoice lines, from raw CSV files to validated sales analytics."""

__version__ = "0.1.0"

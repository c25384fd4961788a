"""Tillhouse: Spark pipelines that turn messy retail source files into audited analytics tables."""

__version__ = "0.1.0"

"""Spark pipelines for support ticket cleaning, warehousing, triage and similar-case retrieval."""

__version__ = "0.1.0"

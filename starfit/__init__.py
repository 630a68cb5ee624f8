"""Starfit: load, profile, split and model star ratings on Apache Spark."""

__version__ = "0.1.0"

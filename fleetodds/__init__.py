"""Audited claim probabilities for vehicle-fleet insurance policies, on Apache Spark."""

__version__ = "0.1.0"

"""Validation, reconciliation and month-end jobs for an insurer's claim sheets, built on Apache Spark."""

__version__ = "0.2.0"

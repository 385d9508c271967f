"""Ingest, audit, report on and model mobile network call detail records (CDRs) with Spark."""

__version__ = "0.1.0"

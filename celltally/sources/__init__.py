"""Readers for station file folders, the delivery log and stored tables."""

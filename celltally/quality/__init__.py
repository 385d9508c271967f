"""Data quality checks for station deliveries and stored tables."""

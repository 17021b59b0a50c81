"""Data quality checks to run before or after a load."""

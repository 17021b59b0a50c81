"""Column expressions for parsing, normalizing and aggregating staged data."""

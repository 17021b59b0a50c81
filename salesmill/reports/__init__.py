"""Aggregate reports for the sales dashboards."""

"""Data sinks: the staging folder, CSV exports, Parquet tables and JDBC databases."""

"""Readers for workbooks, CSV files and the Parquet tables of a data folder."""

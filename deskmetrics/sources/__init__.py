"""Readers: stored Parquet tables, vendor CSV and workbook exports, JDBC."""

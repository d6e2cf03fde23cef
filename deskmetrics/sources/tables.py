"""Reading the stored Parquet tables and the two small configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def header_map_from(df: DataFrame) -> dict[str, str]:
    """The rename map of a ``(source_column, target_column)`` table.

    Column names are plan metadata, so the map is brought to the driver.
    """
    rows = df.select("source_column", "target_column").collect()
    return {r["source_column"]: r["target_column"] for r in rows}


def read_header_map(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """The ``header_map`` table of ``tables_dir`` as a dict."""
    return header_map_from(read_table(spark, tables_dir, "header_map"))

"""File readers: vendor CSV exports, Parquet, and the suffix-dispatching ticket loader."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.config import CSV_NA_TOKENS
from deskmetrics.operators.cleaning import clean_tickets

HEADER_READERS = 32
"""Files whose headers are read at the same time."""


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files under ``path``, grouped by their first line, the only one read of each. Empty files are left out."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def name_and_header(uri: str) -> tuple[str, str | None]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        codec, data = codecs.getCodec(file), file.getFileSystem(conf).open(file)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(data) if codec else data, "UTF-8"))
        try:
            return file.toString(), lines.readLine()
        finally:
            lines.close()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for name, header in pool.map(name_and_header, spark.read.text(path).inputFiles()):
            if header is not None:
                groups.setdefault(header, []).append(name)
    return sorted(sorted(files) for files in groups.values())


def scan_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read vendor CSV files with a header row into all-string columns.

    Quotes are doubled inside quoted fields, fields may hold line breaks
    (CR LF included), and a whole cell equal to a standard missing-value token
    becomes NULL. Surrounding white space is kept and numeric-looking ids stay
    text. Files may order their columns differently or lack some: values follow
    their header, and an absent column is NULL. ``multiline`` parsing makes each
    file one split; turn it off for large exports known to have no line breaks
    inside fields so that files are split across tasks. In files whose records
    end in CR LF, the parser reads a CR LF inside a quoted field as LF; files
    with LF record ends (as Spark writes them) keep it.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )
    groups = _files_by_header(spark, path)
    parts = [reader.csv(files) for files in groups] if len(groups) > 1 else [reader.csv(path)]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    tokens = list(CSV_NA_TOKENS)
    return raw.select(
        *[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )


def _suffix(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def read_tickets_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticket file or folder by its suffix (case ignored): .csv, .xlsx or .parquet."""
    if not path:
        raise ValueError("a path is required for file sources")
    kind = _suffix(path)
    if kind == "csv":
        return scan_csv(spark, path)
    if kind == "xlsx":
        from deskmetrics.sources.workbooks import scan_workbooks

        return scan_workbooks(spark, path)
    if kind == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file type {kind!r} for {path!r}; use .csv, .xlsx or .parquet")


def load_tickets(
    spark: SparkSession,
    path: str | None = None,
    source: str = "file",
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    status: str | None = None,
    header_map: Mapping[str, str] | None = None,
    jdbc_options: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Load tickets from a file or the database and always return cleaned rows.

    The bounds keep rows with ``created_date`` at or after ``start_date``
    00:00 and at or before ``end_date`` 00:00, and the status compares the raw
    text before label normalization; rows with NULL in a tested column fail the
    test. For the database the bounds are pushed into the source query, and with
    both of them ``partitions`` tasks read ranges of creation time side by side.
    Files whose ``created_date`` is typed have the bounds pushed into their scan.
    """
    from deskmetrics.operators.cleaning import map_fields
    from deskmetrics.operators.filters import filter_source, source_bounds, where_computed

    if source == "database":
        from deskmetrics.sources.jdbc import scan_jdbc

        raw = scan_jdbc(spark, dict(jdbc_options or {}), start_date, end_date, status, partitions)
        return clean_tickets(raw, header_map)
    if source != "file":
        raise ValueError(f"source must be 'file' or 'database', not {source!r}")
    raw = map_fields(read_tickets_file(spark, path or ""), header_map)
    if status is not None:
        raw = filter_source(raw, status=status)
    if dict(raw.dtypes).get("created_date", "string") != "string":
        return clean_tickets(filter_source(raw, start_date, end_date), {})
    cleaned = clean_tickets(raw, {})
    bounds = source_bounds(start_date, end_date)
    return cleaned if bounds is None else where_computed(cleaned, bounds)

"""Writers: ticket tables in append, replace or fail mode, and CSV exports.

Row counts of a write come from an ``Observation`` on the written DataFrame,
collected by the write itself, so no second pass over the data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.numeric import plain_text

# Write modes and their Spark save modes.
SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}

# Written timestamps keep microseconds and no zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Marker that never occurs in data, so that on reading only a truly empty
# field is NULL and a quoted empty field stays the empty string.
_CSV_NULL_MARKER = "\u0000"


def is_path(target: str) -> bool:
    """A target with a slash or a URI scheme is a folder; otherwise a catalog table name."""
    return "/" in target or ":" in target


def save_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}, not {mode!r}")
    return SAVE_MODES[mode]


def write_table(df: DataFrame, target: str, mode: str = "append", fmt: str = "parquet") -> int:
    """Write ``df`` to a folder or catalog table and return the number of rows written.

    ``fail`` raises before writing anything when the target exists; on a new
    target it acts as ``replace``.
    """
    observation = Observation("rows_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(save_mode(mode))
    if is_path(target):
        writer.format(fmt).save(target)
    else:
        writer.format(fmt).saveAsTable(target)
    return int(observation.get["rows"])


def read_table_target(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read back a folder or catalog table written by ``write_table``."""
    return spark.read.format(fmt).load(target) if is_path(target) else spark.table(target)


def write_csv(df: DataFrame, path: str, mode: str = "replace") -> int:
    """Write UTF-8 CSV with a header row; returns the rows written.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled, NULL is an empty field and the empty string a quoted empty field,
    white space is kept, timestamps keep microseconds, and doubles have no exponent.
    """
    observation = Observation("csv_rows")
    plain = df.withColumns({c: plain_text(F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "double"})
    observed = plain.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode(save_mode(mode))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )
    return int(observation.get["rows"])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files written by ``write_csv`` with every column as string."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _CSV_NULL_MARKER)
        .schema(schema)
        .csv(path)
    )


# Schemas of the stored tables, for creating them empty.
TICKET_TABLE_SCHEMA = (
    "ticket_id string, created_date timestamp_ntz, resolved_date timestamp_ntz, category string, "
    "priority string, assigned_team string, assigned_technician string, status string, "
    "resolution_time_hours double, created_week int, created_month string, created_weekday string"
)
USER_TABLE_SCHEMA = (
    "user_id bigint, subject_id string, email string, name string, picture string, email_verified boolean, "
    "created_at timestamp_ntz, last_login timestamp_ntz, role string, is_active boolean, metadata string"
)


def create_table(spark: SparkSession, target: str, schema: str, fmt: str = "parquet") -> bool:
    """Create an empty typed table at ``target`` unless one exists; True when it was created.

    Spark tables enforce no keys or NOT NULL constraints; ``validate_tickets``
    checks those on the rows instead.
    """
    try:
        read_table_target(spark, target, fmt).schema
        return False
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "TABLE_OR_VIEW_NOT_FOUND" not in str(err):
            raise
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore").format(fmt)
    if is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return True


def create_ticket_table(spark: SparkSession, target: str) -> bool:
    """Create the empty stored ticket table unless it exists."""
    return create_table(spark, target, TICKET_TABLE_SCHEMA)


def create_user_table(spark: SparkSession, target: str) -> bool:
    """Create the empty user table unless it exists."""
    return create_table(spark, target, USER_TABLE_SCHEMA)

"""Structured Streaming jobs over landed vendor exports and login records.

Two patterns are used:

* Live aggregates (daily volume, SLA compliance) are streaming aggregations
  whose state lives in Spark's state store under the checkpoint location. Every
  micro-batch rewrites the small result table. No watermark is set: a row that
  lands months after its day must still count, and the state is one row per
  day or priority.
* Syncs (tickets, users) write each micro-batch's newest version per key into a
  log folder partitioned by batch id. Rewriting a batch replaces exactly its
  own partition, so a batch replayed after a failure is idempotent, and the
  current table is the newest version per key across the log. Arrival order
  and batching do not change the result, and progress resumes from the
  checkpoint after a stop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskmetrics.operators import cleaning, metrics, sync, users
from deskmetrics.operators.cleaning import STORED_COLUMNS
from deskmetrics.operators.ordering import with_global_position
from deskmetrics.operators.versions import VERSION_ORDER

BATCH = "batch_id"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Files landing in ``folder`` (matching ``glob``) as a stream with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def _start(df: DataFrame, checkpoint: str, handler, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _rewrite_result(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handle


# ---------------------------------------------------------------- live aggregates


def start_daily_volume(
    exports: DataFrame,
    header_map: Mapping[str, str],
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep tickets per creation day up to date as export rows arrive, late rows included."""
    daily = metrics.trend_daily(cleaning.clean_tickets(exports, header_map))
    return _start(daily, checkpoint, _rewrite_result(result_path), "complete", available_now)


def start_sla_compliance(
    exports: DataFrame,
    header_map: Mapping[str, str],
    policy,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-priority SLA compliance up to date as export rows arrive."""
    compliance = metrics.sla_compliance(cleaning.clean_tickets(exports, header_map), policy)
    return _start(compliance, checkpoint, _rewrite_result(result_path), "complete", available_now)


# ---------------------------------------------------------------- ticket sync

# Columns kept in the ticket log: what the stored table holds plus what decides
# between versions.
TICKET_LOG_COLUMNS = tuple(dict.fromkeys(("ticket_id", *VERSION_ORDER, *STORED_COLUMNS)))


def start_ticket_sync(
    exports: DataFrame,
    header_map: Mapping[str, str],
    stored: DataFrame,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Supply the stored table with export tickets it lacks, newest loaded version per id.

    ``stored`` is the stored table's starting content; its ids are never
    added and its rows never changed.
    """
    cleaned = cleaning.clean_tickets(exports, header_map)
    stored_ids = stored.select("ticket_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        missing = batch.where(F.col("ticket_id").isNotNull()).join(stored_ids, "ticket_id", "left_anti")
        newest = sync.latest_versions(missing, TICKET_LOG_COLUMNS)
        newest.write.mode("overwrite").parquet(f"{log_path}/{BATCH}={batch_id}")

    return _start(cleaned, checkpoint, handle, "append", available_now)


def added_tickets(spark: SparkSession, log_path: str) -> DataFrame:
    """The tickets added so far: newest logged version per id, in the stored table's columns."""
    return sync.latest_versions(spark.read.parquet(log_path).drop(BATCH), STORED_COLUMNS)


# ---------------------------------------------------------------- login sync


def _read_batches_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).where(F.col(BATCH) < batch_id).drop(BATCH)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def start_login_sync(
    logins: DataFrame,
    start_users: DataFrame,
    log_path: str,
    ids_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the user table current from a stream of login records.

    Each micro-batch logs, per subject, its newest profile and first login.
    Subjects unknown to the starting table and to earlier batches get user ids
    after the largest id so far, in order of first login then subject; an id
    is never changed once given.
    """
    profiles = users.normalize_profiles(logins)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = users.latest_profiles(batch)
        latest.write.mode("overwrite").parquet(f"{log_path}/{BATCH}={batch_id}")
        logged = spark.read.parquet(f"{log_path}/{BATCH}={batch_id}")
        given = _read_batches_before(spark, ids_path, batch_id, "subject_id string, user_id bigint")
        known = start_users.select("subject_id", "user_id").unionByName(given)
        top = known.agg(F.max("user_id")).first()[0] or 0
        new = logged.select("subject_id", "first_login").join(known.select("subject_id"), "subject_id", "left_anti")
        order = [F.col("first_login").asc_nulls_last(), F.col("subject_id").asc()]
        numbered = with_global_position(new, order, "_rank").select(
            "subject_id", (F.lit(int(top)) + F.col("_rank")).alias("user_id")
        )
        numbered.write.mode("overwrite").parquet(f"{ids_path}/{BATCH}={batch_id}")

    return _start(profiles, checkpoint, handle, "append", available_now)


def current_users(spark: SparkSession, start_users: DataFrame, log_path: str, ids_path: str) -> DataFrame:
    """The user table after every logged batch, with the user ids given to new subjects."""
    logged = spark.read.parquet(log_path).drop(BATCH)
    newest = F.max(F.struct(F.col("last_login"), *[F.col(c) for c in users.PROFILE_COLUMNS]))
    latest = logged.groupBy("subject_id").agg(newest.alias("_new"), F.min("first_login").alias("first_login"))
    latest = latest.select(
        "subject_id",
        *[F.col("_new").getField(c).alias(c) for c in users.PROFILE_COLUMNS],
        F.col("_new").getField("last_login").alias("last_login"),
        "first_login",
    )
    rows = users.merge_profiles(start_users, latest)
    ids = spark.read.parquet(ids_path).drop(BATCH).withColumnRenamed("user_id", "_given_id")
    new = rows.where(~F.col("_known")).drop("user_id").join(ids, "subject_id", "left")
    new = new.withColumnRenamed("_given_id", "user_id")
    return rows.where(F.col("_known")).unionByName(new).select(*users.USER_COLUMNS)

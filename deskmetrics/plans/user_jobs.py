"""Jobs over identity-provider logins and the application's user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import accounts, users
from deskmetrics.session import fresh_path
from deskmetrics.sources.tables import read_table


def login_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_records")


def app_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_users")


def normalize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete user profiles from every login record that has a subject."""
    return users.normalize_profiles(login_records(spark, tables_dir))


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored users of every subject that logged in (ten columns)."""
    subjects = login_records(spark, tables_dir).where(F.col("sub") != F.lit("")).select("sub")
    return users.lookup_users(app_users(spark, tables_dir), subjects)


def users_with_role(spark: SparkSession, tables_dir: str, required_role: str = "analyst") -> DataFrame:
    """Active users whose role grants ``required_role``."""
    return users.users_with_role(app_users(spark, tables_dir), required_role)


def sync_user_logins(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all login records to the user table and write the new snapshot.

    The snapshot goes to ``out_dir`` (by default a new folder under the shared
    checkpoint folder), never over the table being read, and is returned as
    read back from there.
    """
    target = out_dir or fresh_path(spark, "app_users_snapshot")
    snapshot = users.upsert_users(app_users(spark, tables_dir), users.normalize_profiles(login_records(spark, tables_dir)))
    snapshot.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that probably belong to one person, as they share e-mail addresses."""
    return accounts.linked_accounts(app_users(spark, tables_dir), login_records(spark, tables_dir))


def login_sessions(spark: SparkSession, tables_dir: str, lifetime: int = 3_600) -> DataFrame:
    """Sessions of each user, and their length."""
    return accounts.login_sessions(login_records(spark, tables_dir), lifetime)

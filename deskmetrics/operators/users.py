"""User-table upkeep from identity-provider login records, as batch table operations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT_ROLE, PLACEHOLDER_EMAIL_DOMAIN, ROLE_GRANTS
from deskmetrics.functions.text import blank_to_null
from deskmetrics.operators.ordering import with_global_position

USER_COLUMNS = (
    "user_id",
    "subject_id",
    "email",
    "name",
    "picture",
    "email_verified",
    "created_at",
    "last_login",
    "role",
    "is_active",
    "metadata",
)
PROFILE_COLUMNS = ("email", "name", "picture", "email_verified")


def normalize_profiles(logins: DataFrame, domain: str = PLACEHOLDER_EMAIL_DOMAIN) -> DataFrame:
    """Complete profiles from login records; records without a subject are dropped.

    Empty strings count as missing. E-mail falls back to the preferred user
    name; the name to nickname, given name, the e-mail's local part, then
    'Unknown User'; only then does a missing e-mail become ``sub@domain``.
    """
    email = F.coalesce(blank_to_null("email"), blank_to_null("preferred_username"))
    name = F.coalesce(
        blank_to_null("name"),
        blank_to_null("nickname"),
        blank_to_null("given_name"),
        F.substring_index(email, "@", 1),
        F.lit("Unknown User"),
    )
    return logins.where(blank_to_null("sub").isNotNull()).select(
        F.col("sub").alias("subject_id"),
        F.coalesce(email, F.concat(F.col("sub"), F.lit("@" + domain))).alias("email"),
        name.alias("name"),
        F.coalesce(blank_to_null("picture"), F.lit("")).alias("picture"),
        F.coalesce(F.col("email_verified"), F.lit(False)).alias("email_verified"),
        F.col("login_at"),
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Per subject: the newest login's profile, its time, and the first login time.

    One map-side combined aggregate (``max`` of a struct led by login_at), so a
    shared subject with many logins never gathers its rows in one task.
    """
    newest = F.max(F.struct(F.col("login_at"), *[F.col(c) for c in PROFILE_COLUMNS]))
    agg = profiles.groupBy("subject_id").agg(newest.alias("_new"), F.min("login_at").alias("first_login"))
    return agg.select(
        "subject_id",
        *[F.col("_new").getField(c).alias(c) for c in PROFILE_COLUMNS],
        F.col("_new").getField("login_at").alias("last_login"),
        "first_login",
    )


def upsert_users(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """The new user table after applying normalized login profiles.

    Known subjects get the newest profile (overwriting stored values, empty
    ones included) and last_login; they keep user_id, created_at, role,
    is_active and metadata. New subjects get created_at = first login, role
    'user', active, no metadata, and ids after the current maximum in order of
    first login, then subject. Users without logins are unchanged. Applying
    the same batch twice gives the same table.
    """
    rows = merge_profiles(users, latest_profiles(profiles))
    return assign_new_ids(rows, users).select(*USER_COLUMNS)


def merge_profiles(users: DataFrame, latest: DataFrame) -> DataFrame:
    """Full outer join of stored users with per-subject newest profiles.

    Rows of new subjects have a NULL user_id; ``_known`` tells them apart and
    ``_first`` carries their first login for numbering.
    """
    u = users.alias("u")
    p = latest.alias("p")
    merged = u.join(p, F.col("u.subject_id") == F.col("p.subject_id"), "full_outer")
    known = F.col("u.subject_id").isNotNull()
    has_login = F.col("p.subject_id").isNotNull()

    def pick(c: str) -> Column:
        return F.when(has_login, F.col(f"p.{c}")).otherwise(F.col(f"u.{c}"))

    return merged.select(
        F.col("u.user_id").alias("user_id"),
        F.coalesce(F.col("u.subject_id"), F.col("p.subject_id")).alias("subject_id"),
        *[pick(c).alias(c) for c in PROFILE_COLUMNS],
        F.when(known, F.col("u.created_at")).otherwise(F.col("p.first_login")).alias("created_at"),
        pick("last_login").alias("last_login"),
        F.when(known, F.col("u.role")).otherwise(F.lit(DEFAULT_ROLE)).alias("role"),
        F.when(known, F.col("u.is_active")).otherwise(F.lit(True)).alias("is_active"),
        F.when(known, F.col("u.metadata")).otherwise(F.lit(None).cast("string")).alias("metadata"),
        F.col("p.first_login").alias("_first"),
        known.alias("_known"),
    )


def assign_new_ids(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Number rows without a user_id after the current maximum, by first login then subject.

    The current maximum is one scalar; the order of the new subjects is a
    distributed sort with per-partition offsets (see ``with_global_position``).
    """
    top = users.agg(F.max("user_id")).first()[0] or 0
    new = rows.where(~F.col("_known"))
    order = [F.col("_first").asc_nulls_last(), F.col("subject_id").asc()]
    numbered = with_global_position(new, order, "_rank").withColumn("user_id", F.lit(int(top)) + F.col("_rank"))
    return rows.where(F.col("_known")).unionByName(numbered.drop("_rank"))


def lookup_users(users: DataFrame, subject_ids: DataFrame | Iterable[str]) -> DataFrame:
    """Stored users whose subject is in the set (ten columns, metadata left out)."""
    if not isinstance(subject_ids, DataFrame):
        subject_ids = users.sparkSession.createDataFrame([(s,) for s in subject_ids], "subject_id string")
    ids = subject_ids.select(F.col(subject_ids.columns[0]).alias("subject_id")).distinct()
    return users.join(ids, "subject_id", "left_semi").select(*[c for c in USER_COLUMNS if c != "metadata"])


def grants_role(role: Column, required: str) -> Column:
    """Whether ``role`` grants ``required``; unknown and NULL roles grant 'user' only."""
    granting = [r for r, granted in ROLE_GRANTS.items() if required in granted]
    known = list(ROLE_GRANTS)
    cond = role.isin(granting) if granting else F.lit(False)
    if required == DEFAULT_ROLE:
        cond = cond | role.isNull() | ~role.isin(known)
    return F.coalesce(cond, F.lit(False))


def users_with_role(users: DataFrame, required_role: str) -> DataFrame:
    """Active users whose role grants ``required_role``."""
    active = F.coalesce(F.col("is_active"), F.lit(False))
    return users.where(active & grants_role(F.col("role"), required_role)).select("user_id", "subject_id", "role")

"""Accounts and their use: people with several accounts, and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.text import strip_ws
from deskmetrics.operators.components import components
from deskmetrics.operators.ordering import in_order, previous_rows, running_totals
from deskmetrics.session import checkpoint_base


def account_addresses(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    """Every account's (``subject_id``) different e-mail addresses; ``address`` is NULL for accounts without one.

    Addresses are compared in lower case, trimmed, and without a tag such as ``+new``.
    """
    named = logins.where("sub != ''").select(F.col("sub").alias("subject_id"), F.explode(F.array("email", "preferred_username")).alias("address"))
    known = accounts.where("subject_id is not null").select("subject_id", F.col("email").alias("address")).unionByName(named)
    plain = F.regexp_replace(F.lower(strip_ws("address")), r"^([^+]*)\+[^@]*@", "$1@")
    return known.select("subject_id", F.when(F.col("address").contains("@"), plain).alias("address")).distinct()


def linked_accounts(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    """Accounts that are linked by common addresses, over any number of accounts in between, as one person.

    An address is a node of its own between its accounts, so one that thousands share
    makes thousands of links, not millions.
    """
    checkpoint_base(accounts.sparkSession)
    held = account_addresses(accounts, logins).checkpoint()
    node = lambda kind, name: F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))  # accounts come before addresses
    joined = components(held.where("address is not null").select(node(0, "subject_id").alias("a"), node(1, "address").alias("b")))
    people = joined.where("node.kind = 0").select(F.col("node.name").alias("subject_id"), F.col("label.name").alias("person_id"))
    alone = held.groupBy("subject_id").agg(F.count("address").alias("n")).where("n = 0").select("subject_id", F.col("subject_id").alias("person_id"))
    everyone = people.unionByName(alone).checkpoint()
    sizes = everyone.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")).checkpoint()
    return everyone.join(sizes, "person_id").select("subject_id", "person_id", "accounts")


def login_sessions(logins: DataFrame, lifetime: int = 3_600) -> DataFrame:
    """Sessions of each subject: logins that follow one another in less than ``lifetime`` seconds.

    Logins are sorted over range partitions, and sessions go on across their borders, so a
    shared account with very many logins does not end up in one task.
    """
    times = logins.where("sub != '' and login_at is not null").select(F.col("sub").alias("subject_id"), "login_at").distinct()
    placed = previous_rows(in_order(times, ["subject_id", "login_at"], "subject_id", "login_at"), "subject_id", ["login_at"], "before")
    valid = F.make_dt_interval(secs=F.lit(lifetime))
    begins = F.col("before").isNull() | (F.col("login_at") - F.col("before.login_at") >= valid)
    numbered = running_totals(placed, "subject_id", {"session": begins.cast("long")})
    sessions = numbered.groupBy("subject_id", "session").agg(
        F.min("login_at").alias("session_start"), (F.max("login_at") + valid).alias("session_end"), F.count(F.lit(1)).alias("logins")
    )
    seconds = (F.col("session_end") - F.col("session_start")).cast("interval second").cast("decimal(18,6)").cast("double")
    return sessions.select("subject_id", "session_start", "session_end", (seconds / 60).alias("session_minutes"), "logins")

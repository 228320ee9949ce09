"""Accounts: sign-ups and the access rule of each logged command."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.ranking import number_rows


def register_customers(users: DataFrame, session_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register customers from ``signup`` events: the first request for a free username wins.

    Returns ``(new_users, outcomes)`` with outcomes ``seq, username, status,
    user_id``. Usernames compare exactly (case-sensitive, untrimmed); null or
    empty is ``rejected``; a name already taken, or accepted from an earlier
    seq, is a ``conflict``. Accepted sign-ups get ids after the largest
    existing id, in seq order.
    """
    signups = session_events.filter(F.col("kind") == "signup").select("seq", "username")
    taken = users.select(F.col("username").alias("__taken"))
    s = signups.join(taken, signups["username"] == F.col("__taken"), "left")
    bad = F.col("username").isNull() | (F.col("username") == "")
    free = s.filter(~bad & F.col("__taken").isNull())
    first = free.groupBy("username").agg(F.min("seq").alias("__first"))
    s = s.join(first, "username", "left")
    status = F.when(bad, "rejected").when(F.col("seq") == F.col("__first"), "accepted").otherwise("conflict")
    s = s.withColumn("status", status)
    accepted = s.filter(F.col("status") == "accepted").select("seq", "username")
    top = users.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("__top"))
    numbered = number_rows(accepted, ["seq"], "__n").crossJoin(top).select(
        "seq", "username", (F.col("__top") + F.col("__n")).alias("user_id")
    )
    outcomes = s.join(numbered.select("seq", "user_id"), "seq", "left").select("seq", "username", "status", "user_id")
    new_users = users.select("user_id", "username", "role").unionByName(
        numbered.select("user_id", "username", F.lit("customer").alias("role"))
    )
    return new_users, outcomes


# Which roles may issue each logged command: (source table, kind filter or None,
# allowed roles, where None admits any known user but not a guest).
ACCESS_RULES = [
    ("checkout_requests", None, ("guest", "customer")),
    ("catalogue_changes", None, ("owner",)),
    ("message_posts", "question", ("customer",)),
    ("message_posts", "reply", ("owner",)),
    ("session_events", "sync", None),
    ("assistant_calls", None, ("customer",)),
]


def screen_commands(sources: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Sort every logged command into allowed or refused by the role its action requires.

    ``sources`` maps table name to its (de-duplicated) log. The actor's role
    comes from ``users``; a null or unknown user is a ``guest``. A refused
    guest gets ``unauthenticated``, any other refusal ``forbidden``.
    """
    parts = []
    for name in ("checkout_requests", "catalogue_changes", "message_posts", "session_events", "assistant_calls"):
        df = sources[name]
        kind = F.col("kind") if "kind" in df.columns else F.lit(None).cast("string")
        if name == "session_events":
            df = df.filter(F.col("kind") == "sync")
        parts.append(df.select(F.lit(name).alias("source"), "seq", "user_id", kind.alias("kind")))
    cmds = parts[0]
    for p in parts[1:]:
        cmds = cmds.unionByName(p)
    roles = users.select(F.col("user_id").alias("__uid"), F.col("role").alias("__role"))
    j = cmds.join(roles, cmds["user_id"] == F.col("__uid"), "left")
    role = F.coalesce(F.col("__role"), F.lit("guest"))
    allowed = F.lit(False)
    for source, kind, who in ACCESS_RULES:
        cond = (F.col("source") == source) & (role != "guest" if who is None else role.isin(*who))
        if kind is not None:
            cond = cond & (F.col("kind") == kind)
        allowed = allowed | cond
    return j.select(
        "source", "seq", role.alias("role"), allowed.alias("allowed"),
        F.when(allowed, F.lit(None).cast("string")).when(role == "guest", "unauthenticated")
        .otherwise("forbidden").alias("reason"),
    )

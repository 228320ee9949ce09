"""Customer questions and owner replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.ranking import number_rows
from orchard.functions.timefmt import clock_label
from orchard.functions.text import is_blank, strip_ws

MESSAGE_COLUMNS = [
    "message_id", "customer_id", "question", "reply", "status", "created_at", "replied_at", "replied_by_owner_id",
]


def _owner_names(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("__oid"), F.col("username").alias("owner_name"))


def customer_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Each customer's messages with the replying owner's name, ranked newest first per customer."""
    customers = users.filter(F.col("role") == "customer").select(F.col("user_id").alias("customer_id"))
    mine = messages.join(customers, "customer_id", "left_semi")
    j = mine.join(_owner_names(users), mine["replied_by_owner_id"] == F.col("__oid"), "left").drop("__oid")
    out = j.select(*MESSAGE_COLUMNS[:-1], "owner_name")
    return number_rows(out, [F.col("created_at").desc(), F.col("message_id").asc()], "rank", keys=["customer_id"])


def owner_inbox(messages: DataFrame, users: DataFrame) -> DataFrame:
    """All messages from known askers with asker and replier names; pending first, then newest."""
    askers = users.select(F.col("user_id").alias("customer_id"), F.col("username").alias("customer_name"))
    j = messages.join(askers, "customer_id").join(
        _owner_names(users), F.col("replied_by_owner_id") == F.col("__oid"), "left"
    )
    out = j.select(
        "message_id", "customer_id", "customer_name", "question", "reply", "status", "created_at", "owner_name",
    )
    answered = (F.col("status") != "pending").cast("bigint")
    order = [answered.asc(), F.col("created_at").desc(), F.col("message_id").asc()]
    return number_rows(out, order, "rank")


def new_message_id(seq: Column) -> Column:
    """A UUID-shaped id for the message created by post ``seq``; stable across reruns."""
    h = F.sha2(F.concat(F.lit("message:"), seq.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def apply_message_posts(messages: DataFrame, posts: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply posted questions and replies as if one at a time by ``seq``.

    Returns ``(new_messages, outcomes)`` with outcomes ``seq, kind, status,
    message_id``. A question from a non-customer is ``forbidden``, a blank one
    ``rejected``, else a new pending message. A reply from a non-owner is
    ``forbidden``, a blank one ``rejected``; the first remaining reply to a
    message that is still pending is ``accepted`` and answers it, and every
    other reply (unknown id, already answered) is a ``conflict``. New ids
    cannot be named by replies, so a reply's fate depends only on the stored
    messages and earlier replies: the earliest qualifying reply per message
    is found with one ``min`` aggregate.
    """
    roles = users.select(F.col("user_id").alias("__uid"), F.col("role").alias("__role"))
    p = posts.join(roles, posts["user_id"] == F.col("__uid"), "left")
    text = strip_ws("text")
    blank = is_blank("text")
    pending = messages.filter(F.col("status") == "pending").select(F.col("message_id").alias("__pending"))
    p = p.join(pending, p["message_id"] == F.col("__pending"), "left")
    is_q = F.col("kind") == "question"
    is_r = F.col("kind") == "reply"
    pre = (
        F.when(is_q & ~F.coalesce(F.col("__role") == "customer", F.lit(False)), "forbidden")
        .when(is_r & ~F.coalesce(F.col("__role") == "owner", F.lit(False)), "forbidden")
        .when(~is_q & ~is_r, "forbidden")
        .when(blank, "rejected")
        .when(is_r & F.col("__pending").isNull(), "conflict")
    )
    p = p.select("seq", "ts", "user_id", "kind", "message_id", text.alias("clean"), pre.alias("pre"))
    winners = p.filter(is_r & F.col("pre").isNull()).groupBy("message_id").agg(F.min("seq").alias("__win"))
    p = p.join(winners, "message_id", "left")
    status = (
        F.when(F.col("pre").isNotNull(), F.col("pre"))
        .when(is_q, "accepted")
        .when(F.col("seq") == F.col("__win"), "accepted")
        .otherwise("conflict")
    )
    p = p.withColumn("status", status)
    outcomes = p.select(
        "seq", "kind", "status",
        F.when(is_r, F.col("message_id"))
        .when(is_q & (F.col("status") == "accepted"), new_message_id(F.col("seq"))).alias("message_id"),
    )
    answers = p.filter(is_r & (F.col("status") == "accepted")).select(
        F.col("message_id").alias("__mid"), F.col("clean").alias("__reply"), F.col("ts").alias("__at"),
        F.col("user_id").alias("__by"),
    )
    updated = messages.join(answers, messages["message_id"] == F.col("__mid"), "left").select(
        "message_id", "customer_id", "question",
        F.coalesce("__reply", "reply").alias("reply"),
        F.when(F.col("__mid").isNotNull(), F.lit("answered")).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.coalesce("__at", "replied_at").alias("replied_at"),
        F.coalesce("__by", "replied_by_owner_id").alias("replied_by_owner_id"),
    )
    asked = p.filter(is_q & (F.col("status") == "accepted")).select(
        new_message_id(F.col("seq")).alias("message_id"),
        F.col("user_id").alias("customer_id"),
        F.col("clean").alias("question"),
        F.lit(None).cast("string").alias("reply"),
        F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp").alias("replied_at"),
        F.lit(None).cast("bigint").alias("replied_by_owner_id"),
    )
    return updated.unionByName(asked), outcomes


# A date, perhaps with a time, and with seconds, a fraction and a zone after it.
_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"


def localize_timestamps(imported: DataFrame) -> DataFrame:
    """Times written in mixed formats as instants, with the label shown to users.

    Text without a zone is UTC, a date alone is its midnight. Impossible dates
    and any other text have no instant, and their label is the text itself.
    Columns: ``import_id, source, created_at, label``.
    """
    part = lambda i, default: F.coalesce(F.nullif(F.regexp_extract("created_text", _TIMESTAMP, i), F.lit("")), F.lit(default))
    text = F.concat(part(1, ""), F.lit("T"), part(2, "00:00"), part(3, ":00"), part(4, "Z"))
    at = F.when(F.col("created_text").rlike(_TIMESTAMP), text.try_cast("timestamp"))
    timed = imported.select("import_id", "source", at.alias("created_at"), "created_text")
    return timed.select("import_id", "source", "created_at", F.coalesce(clock_label("created_at"), "created_text").alias("label"))

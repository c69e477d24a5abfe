"""Histories and corrections from update messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.keyed import with_previous
from kestrel.plans.streams import user_events_ingest
from kestrel.sources.tables import read_table
from kestrel.streaming import topics

USER_FIELDS = topics.USER_EVENT_FIELDS[1:]
ORDER = ["ts", "kpartition", "msg_offset"]


def _with_previous(events: DataFrame) -> DataFrame:
    day = F.coalesce(F.floor(F.unix_seconds("ts") / 86400), F.lit(-(1 << 40)))
    return with_previous(events.withColumn("day", day), ["id"], "day", ORDER, USER_FIELDS)


def user_events_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the number of events and how often each field differs from the event before."""
    events = _with_previous(user_events_ingest(spark, base_dir).filter("id IS NOT NULL"))
    changed = [F.count(F.when(F.col("previous").isNotNull() & ~F.col(f).eqNullSafe(F.col(f"previous.{f}")), 1))
               .alias(f"{f}_changes") for f in USER_FIELDS]
    return events.groupBy("id").agg(F.count(F.lit(1)).alias("num_events"), *changed)


def user_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past state of each user with its period of validity; the last one is open."""
    events = user_events_ingest(spark, base_dir).filter("id IS NOT NULL")
    newest = F.max_by(F.struct("kpartition", "msg_offset", *USER_FIELDS), F.struct("kpartition", "msg_offset"))
    at = events.groupBy("id", "ts").agg(newest.alias("event")).select("id", "ts", "event.*")
    fields = F.struct(*USER_FIELDS)
    states = _with_previous(at).filter(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(fields))
    # The state after a state is the one before it when time runs backwards.
    back = (states.select("id", *USER_FIELDS, "ts", (-F.unix_micros("ts")).alias("back"), (-F.col("day")).alias("day")))
    return with_previous(back, ["id"], "day", ["back"], ["ts"]).select(
        "id", *USER_FIELDS, F.col("ts").alias("valid_from"), F.col("previous.ts").alias("valid_to"))


def fill_title_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue with each missing field taken from the latest update message that has it."""
    titles = read_table(spark, base_dir, "titles")
    updates, _ = topics.decode_title_updates(
        topics.of_topic(read_table(spark, base_dir, "topic_records"), "title-updates"))
    fields = ["subtitle", "release_date", "director"]
    latest = updates.groupBy(F.col("item_id").alias("of")).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.struct(*ORDER))).alias(f"new_{f}") for f in fields])
    return titles.join(latest, F.col("item_id") == F.col("of"), "left").select(
        "item_id", "title", *[F.coalesce(f, f"new_{f}").alias(f) for f in fields])

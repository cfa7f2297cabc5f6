"""Merging an account change feed into profile state.

Events are applied once per ``update_id`` in ``(changed_at, update_id)``
order: inserts and updates replace each non-null field, a delete removes the
account, and an account that is absent or deleted restarts with all fields
null.  Instead of replaying events one by one, every account is reduced to a
*summary* that can be merged in any order:

* for each field, the value set by the latest event that set it, with that
  event's key ``(changed_at, update_id)``;
* the key of the latest delete;
* the key and kind of the latest event.

A field survives only if it was set after the latest delete.  Because the
merge is a plain ``max`` per column, summaries of disjoint event batches
combine exactly like one pass over all events: late events land in change-time
order whatever their arrival order, and re-applying a batch changes nothing.
The profile snapshot enters as a summary whose key precedes every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["screen_name", "followers", "friends"]
SUMMARY_COLUMNS = ["user_id", "last_delete", "last_event", "has_base"] + [f"{f}_set" for f in FIELDS]


def _key(changed_at: Column, update_id: Column) -> Column:
    return F.struct(changed_at.alias("changed_at"), update_id.alias("update_id"))


def event_rows(updates: DataFrame) -> DataFrame:
    """Per-event summary rows (not yet merged)."""
    key = _key(F.col("changed_at"), F.col("update_id"))
    is_delete = F.col("op") == "delete"
    cols = [F.col("user_id"),
            F.when(is_delete, key).alias("last_delete"),
            F.struct(key.alias("key"), is_delete.alias("is_delete")).alias("last_event"),
            F.lit(False).alias("has_base")]
    for f in FIELDS:
        cols.append(F.when(~is_delete & F.col(f).isNotNull(),
                           F.struct(key.alias("key"), F.col(f).alias("value"))).alias(f"{f}_set"))
    return updates.select(*cols)


def base_rows(profiles: DataFrame) -> DataFrame:
    """Summary rows for a profile snapshot; their key precedes every event."""
    key = _key(F.lit("0001-01-01 00:00:00").cast("timestamp"), F.lit(-(2 ** 63)).cast("bigint"))
    cols = [F.col("user_id"), F.lit(None).cast(
        "struct<changed_at:timestamp,update_id:bigint>").alias("last_delete"),
        F.lit(None).cast("struct<key:struct<changed_at:timestamp,update_id:bigint>,is_delete:boolean>")
        .alias("last_event"),
        F.lit(True).alias("has_base")]
    for f in FIELDS:
        cols.append(F.when(F.col(f).isNotNull(), F.struct(key.alias("key"), F.col(f).alias("value")))
                    .alias(f"{f}_set"))
    return profiles.select(*cols)


def merge_summaries(rows: DataFrame) -> DataFrame:
    """Merge summary rows per account (associative and idempotent)."""
    aggs = [F.max("last_delete").alias("last_delete"), F.max("last_event").alias("last_event"),
            F.max("has_base").alias("has_base")]
    aggs += [F.max(f"{f}_set").alias(f"{f}_set") for f in FIELDS]
    return rows.groupBy("user_id").agg(*aggs)


def current_profiles(summary: DataFrame) -> DataFrame:
    """Accounts present after all events, with their current fields."""
    deleted_after = F.col("last_delete")
    present = (F.col("last_event").isNull() & F.col("has_base")) | \
              (F.col("last_event").isNotNull() & ~F.col("last_event.is_delete"))
    cols = [F.col("user_id")]
    for f in FIELDS:
        s = F.col(f"{f}_set")
        cols.append(F.when(deleted_after.isNull() | (s.getField("key") > deleted_after), s.getField("value")).alias(f))
    cols.append(F.col("last_event.key.changed_at").alias("last_changed_at"))
    return summary.where(present).select(*cols)

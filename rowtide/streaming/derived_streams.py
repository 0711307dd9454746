"""Streams that follow the user table: a topic of its changes, and live users per country and tier.

Both apply the change log to a table store and derive their own output from each
batch. The output is committed together with the batch, so after a stop at any
step the batch is run again and nothing counts twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions.java_hash import partition_for
from rowtide.operators import feed
from rowtide.sinks.table_store import TableStore
from rowtide.streaming.apply_stream import BatchApplier, start_batches

_STORED = "name string, enriched_data string, created_timestamp timestamp, last_modified_timestamp timestamp"
FEED_COLUMNS = (
    "source_partition int, source_offset bigint, user_id string, op string, change_no bigint, "
    + ", ".join(f"{side}_{column.strip()}" for side in ("before", "after") for column in _STORED.split(","))
)
CHANGES_PER_USER = "key struct<user_id: string>, counts struct<changes: bigint>"
USERS_PER_GROUP = "key struct<country_code: string, tier: string>, counts struct<started: bigint, created: bigint, deleted: bigint>"
ARRIVAL_BITS = 40  # an offset is the number of the commit, then the arrival in the batch


def publish_changes(store: TableStore, changes: DataFrame, kept: list) -> dict[str, DataFrame]:
    """The topic records of one batch. All of a user's go to one partition, in order; offsets ascend with gaps."""
    earlier = store.totals(CHANGES_PER_USER).select("key.user_id", F.col("counts.changes").alias("earlier"))
    rows = feed.table_changes(store.current(), changes).join(earlier, "user_id", "left")
    rows = rows.withColumn("change_no", F.col("change_no") + F.coalesce("earlier", F.lit(0))).persist(StorageLevel.MEMORY_AND_DISK)
    kept.append(rows)
    offset = F.lit(store.committed_version() + 1 << ARRIVAL_BITS) + F.col("arrival")
    records = rows.withColumnsRenamed({"log_partition": "source_partition", "log_offset": "source_offset"}).withColumns(
        {"log_partition": partition_for(F.col("user_id"), spec.TOPIC_PARTITIONS), "log_offset": offset}
    )
    counts = rows.groupBy("user_id").agg(F.max("change_no").alias("changes"))
    return {"published": records.drop("arrival", "earlier"), "totals": counts.select(F.struct("user_id").alias("key"), F.struct("changes").alias("counts"))}


def stream_table_changes(records: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None):
    """Start publishing every change that takes effect in ``store``; ``store.published(FEED_COLUMNS)`` reads them."""
    return start_batches(records, BatchApplier(store, checkpoint, derive=publish_changes), trigger)


def group_counter(profiles: DataFrame):
    """What a batch changes in the counts: those of the groups whose users it creates or deletes."""

    def count(store: TableStore, changes: DataFrame, kept: list) -> dict[str, DataFrame]:
        return {"totals": feed.changed_counts(store.totals(USERS_PER_GROUP), store.current(), changes, profiles)}

    return count


def stream_live_user_counts(records: DataFrame, store: TableStore, profiles: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Start keeping the users of each group current; ``live_user_counts`` reads them. ``profiles`` are unique on ``user_id``."""
    if not store.is_committed("start", 0):
        store.write_batch("start", 0, None, 0, totals=feed.starting_counts(store.current(), profiles))
    return start_batches(records, BatchApplier(store, checkpoint, derive=group_counter(profiles)), trigger)


def live_user_counts(store: TableStore) -> DataFrame:
    """One row per country and tier that ever had a live user."""
    rows = store.totals(USERS_PER_GROUP).select("key.*", "counts.*")
    return rows.withColumn("live_users", F.col("started") + F.col("created") - F.col("deleted"))

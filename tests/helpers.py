"""Building small change logs in tests and comparing results."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("enriched_data", T.StringType()),
    T.StructField("created_timestamp", T.TimestampType()),
    T.StructField("last_modified_timestamp", T.TimestampType()),
])

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def ts(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    return int(ts(seconds).timestamp() * 1000)


def envelope(op, key, name="n", t=0.0, image="auto", created=None, extra=None) -> str:
    """A change line; ``image`` is 'after', 'before', 'both' or 'auto' (before for deletes)."""
    img = {"userId": key, "name": name}
    if created is not None:
        img["createdTimestamp"] = created
    where = image if image != "auto" else ("before" if op == "d" else "after")
    body = {"op": op, "before": None, "after": None, "timestamp": ms(t)}
    if where in ("after", "both"):
        body["after"] = img
    if where in ("before", "both"):
        body["before"] = dict(img)
    if extra:
        body.update(extra)
    return json.dumps(body)


def log_df(spark, lines, partition=0, start=0.0, step=1.0):
    """A change log of ``lines`` in one partition, one second apart."""
    rows = [(partition, i, ts(start + i * step), None, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def snapshot_df(spark, keys, name="old"):
    rows = [(k, f"{name}-{k}", f"ENRICHED-{k}", ts(-86400), ts(-86400)) for k in keys]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)

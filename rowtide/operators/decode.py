"""Decoding: raw payloads to typed change events, and reports over them.

All of it is narrow (no shuffle) except the reports that count by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions import envelope as E

EVENT_COLUMNS = (
    "op",
    "user_id",
    "name",
    "created_ms",
    "modified_ms",
    "event_ts",
    "error_reason",
)


def decode_events(records: DataFrame, value: str = "value", fields: Sequence[str] = (), before: Sequence[str] = ()) -> DataFrame:
    """Add the decoded fields of the ``value`` payload to every record.

    Added columns: op, user_id, name, created_ms, modified_ms, event_ts,
    error_reason, key_source (after / before / none; null when the payload is
    not one JSON object) and ts_form. The payload is parsed once per row and
    each field read from it once. ``fields`` names further text fields of the
    image, ``before`` those of the before image (as ``before_<field>``); they
    never make an event invalid.
    """
    decoded = E.with_envelope_fields(records, value)
    reason = E.error_reason(F.col("_v"), F.col("op"), F.col("user_id"), F.col("name"), F.col("event_ts"))
    more = {field: E.text_field(F.col("_v"), field) for field in fields}
    more |= {f"before_{field}": E.image_text(F.col("_v"), "before", field) for field in before}
    return decoded.withColumns({"error_reason": reason, **more}).drop("_v", "_after", "_before")


def valid_events(events: DataFrame) -> DataFrame:
    """Decoded events that pass every rule."""
    return events.where(F.col("error_reason").isNull())


def parsed_objects(records: DataFrame, value: str = "value") -> DataFrame:
    """Records whose payload parses as one JSON object, with the parsed ``_v``."""
    return records.withColumn("_v", E.parse(F.col(value))).where(F.col("_v").isNotNull())


def normalize_event_time(events: DataFrame) -> DataFrame:
    """One event time per decodable record: its form, epoch ms and timestamp."""
    objs = events.where(F.col("ts_form").isNotNull())
    return objs.select(
        "arrival", "ts_form", "event_ts", E.millis_to_timestamp(F.col("event_ts")).alias("event_time")
    )


def extract_key(events: DataFrame) -> DataFrame:
    """The user key of every decodable record, where it came from, and whether the record key agrees."""
    objs = events.where(F.col("key_source").isNotNull())
    agrees = F.when(
        F.col("record_key").isNotNull() & F.col("user_id").isNotNull(),
        F.col("record_key") == F.col("user_id"),
    )
    return objs.select("arrival", "user_id", "key_source", agrees.alias("matches_record_key"))


def flatten_image(events: DataFrame) -> DataFrame:
    """Decodable events as flat rows: chosen image fields, op and times in ms."""
    decodable = events.where(
        F.col("error_reason").isNull() | (F.col("error_reason") != spec.MALFORMED)
    )
    return decodable.select(
        "arrival",
        "op",
        "user_id",
        "name",
        F.coalesce("created_ms", "event_ts").alias("created_ts"),
        F.coalesce("modified_ms", "event_ts").alias("modified_ts"),
        "event_ts",
    )


def enrich_tag(events: DataFrame) -> DataFrame:
    """Every keyed event, valid or not, with the derived tag of its key."""
    keyed = events.where(F.col("user_id").isNotNull())
    return keyed.select("arrival", "op", "user_id", E.tag(F.col("user_id")).alias("enriched_data"))


def define_target(events: DataFrame) -> DataFrame:
    """Valid creates and updates shaped as rows of the target table.

    Missing image times default to the event time; milliseconds become
    microsecond timestamps exactly. Every column is non-null by construction.
    """
    writes = valid_events(events).where(F.col("op").isin(spec.OP_CREATE, spec.OP_UPDATE))
    return writes.select(
        "arrival",
        "user_id",
        "name",
        E.tag(F.col("user_id")).alias("enriched_data"),
        E.millis_to_timestamp(F.coalesce("created_ms", "event_ts")).alias("created_timestamp"),
        E.millis_to_timestamp(F.coalesce("modified_ms", "event_ts")).alias("last_modified_timestamp"),
    )


def check_target_rows(rows: DataFrame) -> DataFrame:
    """Rows that break the target table's rules: null columns, overlong values."""
    bad = (
        F.col("user_id").isNull()
        | F.col("name").isNull()
        | F.col("enriched_data").isNull()
        | F.col("created_timestamp").isNull()
        | F.col("last_modified_timestamp").isNull()
        | (F.char_length("user_id") > spec.MAX_KEY_CHARS)
        | (F.char_length("name") > spec.MAX_NAME_CHARS)
    )
    return rows.where(bad)


def outcome(events: DataFrame) -> DataFrame:
    return events.withColumn("outcome", F.coalesce(F.col("error_reason"), F.lit("valid")))


def validate_events(events: DataFrame) -> DataFrame:
    """Event counts per (log_partition, op, outcome); outcome is valid or the error reason."""
    return (
        outcome(events)
        .groupBy("log_partition", "op", "outcome")
        .agg(F.count(F.lit(1)).alias("events"))
    )


class InvalidEventsError(ValueError):
    """Raised when a run that fails on bad input meets invalid events."""


def require_valid(events: DataFrame, on_error: str = "fail") -> DataFrame:
    """Fail on any invalid event unless ``on_error='flag'``; return the events unchanged.

    The check runs one aggregation over the events (a count of invalid rows).
    """
    if on_error == "flag":
        return events
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'flag'")
    bad = events.where(F.col("error_reason").isNotNull()).select("error_reason").limit(1).collect()
    if bad:
        raise InvalidEventsError(f"invalid change event: {bad[0]['error_reason']}")
    return events


def decode_errors(events: DataFrame) -> DataFrame:
    """Invalid records counted per (error_reason, log_partition), with their arrival range."""
    bad = events.where(F.col("error_reason").isNotNull())
    return bad.groupBy("error_reason", "log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )


def quarantine_rows(events: DataFrame) -> DataFrame:
    """Invalid records with their raw payload and reason, for the quarantine table."""
    return events.where(F.col("error_reason").isNotNull()).select(
        "arrival", "log_partition", "log_offset", "log_ts", "error_reason", "value"
    )


def constraint_violations(events: DataFrame) -> DataFrame:
    """Why each constraint-rejected event broke the table's column rules."""
    bad = events.where(F.col("error_reason") == spec.CONSTRAINT)
    rule = (
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.char_length("name") > spec.MAX_NAME_CHARS, F.lit("long_name"))
        .when(F.char_length("user_id") > spec.MAX_KEY_CHARS, F.lit("long_key"))
    )
    return bad.select(
        "arrival",
        "user_id",
        "op",
        rule.alias("rule"),
        F.char_length("name").cast("int").alias("name_chars"),
        F.char_length("user_id").cast("int").alias("key_chars"),
    )


def key_changing_updates(records: DataFrame) -> DataFrame:
    """Updates whose before and after images name different user keys."""
    objs = parsed_objects(records)
    v = F.col("_v")
    before, after = E.string_key(v, "before"), E.string_key(v, "after")
    rows = objs.select("arrival", E.op(v).alias("op"), before.alias("before_key"), after.alias("after_key"))
    return rows.where(
        (F.col("op") == spec.OP_UPDATE)
        & F.col("before_key").isNotNull()
        & F.col("after_key").isNotNull()
        & (F.col("before_key") != F.col("after_key"))
    ).select("arrival", "before_key", "after_key")


def schema_drift(records: DataFrame) -> DataFrame:
    """Fields the event schema does not know, per scope, with record counts and first sighting."""
    objs = parsed_objects(records)
    v = F.col("_v")
    envelope_keys = F.json_object_keys(F.col("value"))
    before_keys = F.when(
        E.image(v, "before").isNotNull(), F.map_keys(F.try_variant_get(v, "$.before", "map<string,variant>"))
    )
    after_keys = F.when(
        E.image(v, "after").isNotNull(), F.map_keys(F.try_variant_get(v, "$.after", "map<string,variant>"))
    )
    known_env = F.array(*[F.lit(f) for f in spec.ENVELOPE_FIELDS])
    known_img = F.array(*[F.lit(f) for f in spec.IMAGE_FIELDS])
    scoped = F.concat(
        F.transform(F.array_except(envelope_keys, known_env), lambda f: F.struct(F.lit("envelope").alias("scope"), f.alias("field"))),
        F.transform(F.coalesce(F.array_except(before_keys, known_img), F.array().cast("array<string>")), lambda f: F.struct(F.lit("before").alias("scope"), f.alias("field"))),
        F.transform(F.coalesce(F.array_except(after_keys, known_img), F.array().cast("array<string>")), lambda f: F.struct(F.lit("after").alias("scope"), f.alias("field"))),
    )
    found = objs.select("log_partition", "log_offset", "log_ts", F.explode(scoped).alias("f"))
    return found.groupBy(F.col("f.scope").alias("scope"), F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records"), F.min("log_ts").alias("first_seen")
    )

"""Column expressions over the JSON change envelope.

A payload is parsed once into a VARIANT value; every field is then read from
that value inside the JVM, so decoding stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide import spec

IMAGE_TYPE = (
    "struct<userId:string,name:string,createdTimestamp:bigint,lastModifiedTimestamp:bigint>"
)

# ISO-8601 UTC forms accepted for the envelope time, with and without milliseconds.
ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
DIGITS = r"^[0-9]+$"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(value: Column) -> Column:
    """The payload as a VARIANT, or null when it is not one JSON object and nothing else.

    The parser stops after the first value, so the payload is parsed within an
    array: text after the object then breaks the array or adds an element. Only
    a payload that closes the array itself needs a second look.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    closes = value.rlike(r"\}\s*\]")
    whole = ~closes | F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return F.when(value.rlike(r"^\s*\{") & alone & whole, F.try_variant_get(listed, "$[0]", "variant"))


def json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: STRING, BIGINT, OBJECT<...>, VOID, or null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def image(v: Column, which: str) -> Column:
    """The ``before`` or ``after`` image as a struct; null unless it is a JSON object."""
    return F.try_variant_get(v, f"$.{which}", IMAGE_TYPE)


def string_key(v: Column, which: str) -> Column:
    """``userId`` of an image when it is a JSON string, else null."""
    return F.when(json_type(v, f"$.{which}.userId") == "STRING", image(v, which).getField("userId"))


def chosen_image(v: Column) -> Column:
    """``after`` when it is an object, else ``before``: chosen whole, never field by field."""
    after = image(v, "after")
    return F.when(after.isNotNull(), after).otherwise(image(v, "before"))


def key_source(v: Column) -> Column:
    return (
        F.when(v.isNull(), F.lit(None))
        .when(image(v, "after").isNotNull(), F.lit("after"))
        .when(image(v, "before").isNotNull(), F.lit("before"))
        .otherwise(F.lit("none"))
    )


def op(v: Column) -> Column:
    """The ``op`` field when it is a JSON string, else null."""
    return F.when(json_type(v, "$.op") == "STRING", F.try_variant_get(v, "$.op", "string"))


def ts_form(v: Column) -> Column:
    """How the envelope gives its time: number, digits, iso, missing or other."""
    kind = json_type(v, "$.timestamp")
    text = F.try_variant_get(v, "$.timestamp", "string")
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("missing"))
        .when(kind.isin(*INTEGER_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("number"))
        .when((kind == "STRING") & text.rlike(DIGITS), F.lit("digits"))
        .when((kind == "STRING") & _iso_millis(text).isNotNull(), F.lit("iso"))
        .otherwise(F.lit("other"))
    )


def _iso_millis(text: Column) -> Column:
    seconds = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    millis = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return (
        F.when(text.rlike(ISO_SECONDS), F.unix_millis(seconds))
        .when(text.rlike(ISO_MILLIS), F.unix_millis(millis))
    )


def event_ts(v: Column) -> Column:
    """Envelope time in epoch milliseconds: integers and digit strings as ms, ISO UTC text parsed."""
    form = ts_form(v)
    text = F.try_variant_get(v, "$.timestamp", "string")
    return (
        F.when(form == "number", F.try_variant_get(v, "$.timestamp", "bigint"))
        .when(form == "digits", text.try_cast("bigint"))
        .when(form == "iso", _iso_millis(text))
    )


def image_text(v: Column, which: str, field: str) -> Column:
    """A field of the ``before`` or ``after`` image when it is a JSON string, else null."""
    path = f"$.{which}.{field}"
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def text_field(v: Column, field: str) -> Column:
    """Another field of the chosen image when it is a JSON string, else null."""
    return F.when(image(v, "after").isNotNull(), image_text(v, "after", field)).otherwise(image_text(v, "before", field))


def with_envelope_fields(df, value: str = "value"):
    """Add the envelope's fields as plain columns, reading each from the parsed payload once.

    Added: ``_v`` (the payload as VARIANT, null unless one JSON object),
    ``op``, ``key_source``, ``user_id``, ``name``, ``created_ms``,
    ``modified_ms``, ``ts_form`` and ``event_ts``. The work is split over
    several projections so that no field is extracted twice per row.
    """
    step1 = df.withColumn("_v", parse(F.col(value)))
    v = F.col("_v")
    step2 = step1.select(
        "*",
        image(v, "after").alias("_after"),
        image(v, "before").alias("_before"),
        json_type(v, "$.op").alias("_op_kind"),
        F.try_variant_get(v, "$.op", "string").alias("_op_text"),
        json_type(v, "$.timestamp").alias("_ts_kind"),
        F.try_variant_get(v, "$.timestamp", "string").alias("_ts_text"),
        F.try_variant_get(v, "$.timestamp", "bigint").alias("_ts_num"),
    )
    text = F.col("_ts_text")
    step3 = step2.select(
        "*",
        F.when(text.rlike(ISO_SECONDS), F.unix_millis(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))))
        .when(text.rlike(ISO_MILLIS), F.unix_millis(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))))
        .alias("_iso_ms"),
    )
    kind = F.col("_ts_kind")
    is_string = kind == "STRING"
    form = (
        F.when(v.isNull(), F.lit(None))
        .when(kind.isNull() | (kind == "VOID"), F.lit("missing"))
        .when(kind.isin(*INTEGER_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("number"))
        .when(is_string & text.rlike(DIGITS), F.lit("digits"))
        .when(is_string & F.col("_iso_ms").isNotNull(), F.lit("iso"))
        .otherwise(F.lit("other"))
    )
    after, before = F.col("_after"), F.col("_before")
    step4 = step3.select(
        "*",
        form.alias("ts_form"),
        F.when(after.isNotNull(), after).otherwise(before).alias("_img"),
        F.when(v.isNull(), F.lit(None)).when(after.isNotNull(), F.lit("after"))
        .when(before.isNotNull(), F.lit("before")).otherwise(F.lit("none")).alias("key_source"),
        F.when(F.col("_op_kind") == "STRING", F.col("_op_text")).alias("op"),
    )
    form_c, img = F.col("ts_form"), F.col("_img")
    step5 = step4.select(
        "*",
        img.getField("userId").alias("user_id"),
        img.getField("name").alias("name"),
        img.getField("createdTimestamp").alias("created_ms"),
        img.getField("lastModifiedTimestamp").alias("modified_ms"),
        F.when(form_c == "number", F.col("_ts_num"))
        .when(form_c == "digits", text.try_cast("bigint"))
        .when(form_c == "iso", F.col("_iso_ms")).alias("event_ts"),
    )
    return step5.drop("_op_kind", "_op_text", "_ts_kind", "_ts_text", "_ts_num", "_iso_ms", "_img")


def error_reason(value_obj: Column, op_col: Column, user_id: Column, name: Column, ts: Column) -> Column:
    """First failing rule: malformed, unknown_op, no_key, bad_timestamp, constraint; else null."""
    writes_row = op_col.isin(spec.OP_CREATE, spec.OP_UPDATE)
    too_long = (F.char_length(name) > spec.MAX_NAME_CHARS) | (
        F.char_length(user_id) > spec.MAX_KEY_CHARS
    )
    return (
        F.when(value_obj.isNull(), F.lit(spec.MALFORMED))
        .when(op_col.isNull() | ~op_col.isin(*spec.OPS), F.lit(spec.UNKNOWN_OP))
        .when(user_id.isNull(), F.lit(spec.NO_KEY))
        .when(ts.isNull(), F.lit(spec.BAD_TIMESTAMP))
        .when(writes_row & (name.isNull() | too_long), F.lit(spec.CONSTRAINT))
    )


def tag(user_id: Column) -> Column:
    """The derived tag: the prefix followed by the key exactly."""
    return F.concat(F.lit(spec.TAG_PREFIX), user_id)


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of a timestamp's hour in UTC."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)).cast("bigint"))


def utc_moment(text: str) -> Column:
    """A moment given as date and time in UTC."""
    return F.lit(f"{text}Z").cast("timestamp")


def batch_of(log_ts: Column) -> Column:
    """Batch number of a record: whole minutes from the epoch to its append time."""
    return F.floor(F.unix_micros(log_ts) / F.lit(60_000_000)).cast("bigint")

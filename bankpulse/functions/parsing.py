"""Strict, JVM-side parsing of transaction messages.

A message is valid when its value is one JSON object in which each of the six
transaction fields is absent, null or of its declared JSON type.  The object is
parsed once into a VARIANT (``try_parse_json``); each field's JSON type is then
read from the variant, so a quoted number, an out-of-range integer or a
malformed time marks the whole record invalid instead of silently nulling one
field.  Field names are matched exactly (``Account_ID`` counts as absent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.schemas import POSITION, TRANSACTION_FIELDS

# An event time given as text: date, 'T' or space, time, up to six fraction
# digits, then an optional zone ('Z' or +hh:mm / -hh:mm).  No zone means UTC.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"
# Largest epoch-second count whose microsecond value fits in a signed 64-bit integer.
MAX_EPOCH_SECONDS = 9_223_372_036_854

# Follows the message's text where it is checked to be a single JSON value.
END_MARKER = "~end~"

# Characters JSON allows around values.
JSON_BLANKS = " \t\n\r"


def decode_payload(value: Column) -> Column:
    """Record value bytes as UTF-8 text; null stays null, empty bytes give ''."""
    return value.cast("string")


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != F.lit("VOID"))


_TYPE_COLUMNS = {name: f"_t_{name}" for name in TRANSACTION_FIELDS}


def classify_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every record exactly once; valid rows carry ``reason`` null.

    Output: position, ``keep`` columns, ``raw_text``, the six typed fields,
    ``reason`` (null_value / not_json_object / bad_field / null when valid) and
    ``bad_fields`` (mistyped field names in schema order, else empty).

    The work is staged so that each expensive expression is computed once per
    record: the variant, then each field's JSON type, then the checks.  The
    result passes through a generator, a boundary the optimizer does not
    inline through, so a later filter on ``reason`` cannot re-evaluate the
    parse below it.
    """
    extra = [c for c in (keep or []) if c not in POSITION]
    carried = [*POSITION, *extra, "raw_text"]
    text = messages.select(*POSITION, *extra, decode_payload(F.col("value")).alias("raw_text"))
    # The parser stops at the end of the first value.  As the first of two array elements the
    # text must be exactly one value, or the end marker is not the second.
    listed = text.select(*carried, F.try_parse_json(
        F.concat(F.lit("["), F.col("raw_text"), F.lit(f',"{END_MARKER}"]'))).alias("_list"))
    with_variant = listed.select(
        *carried,
        F.when((F.try_variant_get("_list", "$[1]", "string") == END_MARKER)
               & F.try_variant_get("_list", "$[2]", "variant").isNull(),
               F.try_variant_get("_list", "$[0]", "variant")).alias("_v"))

    v = F.col("_v")
    ts_text = F.variant_get(v, "$.transaction_timestamp", "string")
    typed = with_variant.select(
        *carried,
        (v.isNotNull()
         & F.ltrim(F.col("raw_text"), F.lit(JSON_BLANKS)).startswith("{")
         & F.rtrim(F.col("raw_text"), F.lit(JSON_BLANKS)).endswith("}"))
        .alias("_is_object"),
        *[F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")).alias(t)
          for name, t in _TYPE_COLUMNS.items()],
        F.variant_get(v, "$.transaction_id", "string").alias("_id"),
        F.try_variant_get(v, "$.account_id", "int").alias("_acc"),
        F.try_variant_get(v, "$.branch_id", "int").alias("_br"),
        F.try_variant_get(v, "$.channel_id", "int").alias("_ch"),
        ts_text.alias("_ts_text"),
        F.try_variant_get(v, "$.transaction_amount", "double").alias("_amt"),
    )

    t = {name: F.col(c) for name, c in _TYPE_COLUMNS.items()}
    ts_text = F.col("_ts_text")
    # A number is taken from its text: asking the variant for a number raises an error inside for every time given as text.
    ts_long = ts_text.try_cast("long")
    # Text times without a zone are UTC; the pattern check rejects forms the
    # cast alone would accept (date only, slashes, compact digits).
    ts_from_text = F.try_to_timestamp(
        F.when(ts_text.rlike(ZONE_SUFFIX_PATTERN), ts_text).otherwise(F.concat(ts_text, F.lit("Z")))
    )
    ts_value = (
        F.when(t["transaction_timestamp"] == "BIGINT",
               F.when(F.abs(ts_long) <= F.lit(MAX_EPOCH_SECONDS), F.timestamp_seconds(ts_long)))
        .when((t["transaction_timestamp"] == "STRING") & ts_text.rlike(TIMESTAMP_TEXT_PATTERN),
              ts_from_text)
    )
    valued = typed.select(*carried, "_is_object", *_TYPE_COLUMNS.values(), "_id", "_acc", "_br",
                          "_ch", "_amt", ts_value.alias("_ts"))

    def int_ok(name: str, value: str) -> Column:
        return ~_present(t[name]) | ((t[name] == "BIGINT") & F.col(value).isNotNull())

    amount_type = t["transaction_amount"]
    checks = [
        ~_present(t["transaction_id"]) | (t["transaction_id"] == "STRING"),
        int_ok("account_id", "_acc"),
        int_ok("branch_id", "_br"),
        int_ok("channel_id", "_ch"),
        ~_present(t["transaction_timestamp"]) | F.col("_ts").isNotNull(),
        ~_present(amount_type) | amount_type.isin("BIGINT", "DOUBLE", "FLOAT")
        | amount_type.startswith("DECIMAL"),
    ]
    bad = F.array_except(
        F.array(*[F.when(~ok, F.lit(name)) for name, ok in zip(TRANSACTION_FIELDS, checks)]),
        F.array(F.lit(None).cast("string")),
    )
    flagged = valued.select(*carried, "_is_object", "_id", "_acc", "_br", "_ch", "_ts", "_amt",
                            bad.alias("_bad"))
    reason = (
        F.when(F.col("raw_text").isNull(), F.lit("null_value"))
        .when(~F.col("_is_object"), F.lit("not_json_object"))
        .when(F.size("_bad") > 0, F.lit("bad_field"))
    )
    row = F.struct(
        *[F.col(c) for c in carried],
        F.col("_id").alias("transaction_id"),
        F.col("_acc").alias("account_id"),
        F.col("_br").alias("branch_id"),
        F.col("_ch").alias("channel_id"),
        F.col("_ts").alias("transaction_timestamp"),
        F.col("_amt").alias("transaction_amount"),
        reason.alias("reason"),
        F.when(reason == "bad_field", F.col("_bad"))
        .otherwise(F.array().cast("array<string>")).alias("bad_fields"),
    )
    return flagged.select(F.inline(F.array(row)))


def parse_transactions(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid transactions: position, the six typed fields and any ``keep`` columns."""
    extra = [c for c in (keep or []) if c not in POSITION]
    return (
        classify_messages(messages, keep=extra)
        .where(F.col("reason").isNull())
        .select(*POSITION, *TRANSACTION_FIELDS, *extra)
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Every record the parser rejects, with the first applicable reason."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNotNull())
        .select(*POSITION, "reason", "bad_fields", "raw_text")
    )

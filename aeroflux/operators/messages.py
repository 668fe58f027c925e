"""Broker messages: decoding, parsing, quarantine, de-duplication and delivery lag.

Checks run as column expressions in this order: the body must be valid UTF-8,
hold one JSON object, and carry a non-empty EVENT_TYPE and an EVENT_TIME of
the form yyyy-MM-ddTHH:mm:ss. Payload values are read as text and typed
afterwards, so delays written as numbers or as numeric strings both parse.
The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.schemas import PAYLOAD_TIME_FORMAT

# Payload fields the delay statistics need, read as text.
PAYLOAD_FIELDS = ["EVENT_TYPE", "EVENT_TIME", "ORIGIN", "DEST", "DEP_DELAY", "ARR_DELAY"]

_TIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

LATE_AFTER_SECONDS = 300


def decimal_text(text: Column) -> Column:
    """A number written as text or a JSON number, as double; NULL otherwise."""
    return F.when(text.rlike(_NUMBER_RE), F.trim(text).try_cast("double"))


def payload_time(text: Column) -> Column:
    """A payload's time text as a timestamp; NULL if it has any other form."""
    return F.when(text.rlike(_TIME_RE), F.try_to_timestamp(text, F.lit(PAYLOAD_TIME_FORMAT)))


def _checked(messages: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    text = F.col("VALUE").cast("string")
    # As a variant, the event type shows whether it was written as text.
    payload = T.StructType([T.StructField(c, T.VariantType() if c == "EVENT_TYPE" else T.StringType())
                            for c in dict.fromkeys([*PAYLOAD_FIELDS, *extra])])
    checked = messages.withColumn("_TEXT", F.when(F.is_valid_utf8(text), text)).withColumns({
        # Wrapped in brackets, text after the object makes more elements or no array.
        "_OBJECT": F.coalesce(F.col("_TEXT").rlike(r"^\s*\{") & (
            F.json_array_length(F.concat(F.lit("["), F.col("_TEXT"), F.lit("]"))) == 1), F.lit(False)),
        "_P": F.from_json(F.col("_TEXT"), payload),
    })
    etype = F.col("_P.EVENT_TYPE")
    fields_ok = (F.schema_of_variant(etype) == "STRING") & (etype.cast("string") != "") & payload_time(F.col("_P.EVENT_TIME")).isNotNull()
    return checked.withColumn(
        "REASON",
        F.when(F.col("_TEXT").isNull(), "encoding")
        .when(~F.col("_OBJECT"), "json")
        .when(~F.coalesce(fields_ok, F.lit(False)), "fields"),
    )


def _rows_where(checked: DataFrame, keep: Column, *cols: Column) -> DataFrame:
    # A generator rather than a filter: the optimizer would push a filter below
    # the projection and parse every payload twice (for the check and the fields).
    return checked.select(F.explode(F.when(keep, F.array(F.struct(*cols)))).alias("_row")) \
        .select("_row.*")


def parse_event_messages(messages: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed event fields of every well-formed message (redeliveries included).

    Further payload fields named in ``extra`` come as the text given.
    """
    return _rows_where(
        _checked(messages, extra), F.col("REASON").isNull(),
        F.col("MESSAGE_ID"), F.col("TOPIC"),
        F.col("_P.EVENT_TYPE").cast("string").alias("EVENT_TYPE"),
        F.try_to_timestamp(F.col("_P.EVENT_TIME"), F.lit(PAYLOAD_TIME_FORMAT)).alias("EVENT_TIME"),
        F.col("_P.ORIGIN").alias("ORIGIN"),
        F.col("_P.DEST").alias("DEST"),
        decimal_text(F.col("_P.DEP_DELAY")).alias("DEP_DELAY"),
        decimal_text(F.col("_P.ARR_DELAY")).alias("ARR_DELAY"),
        F.col("PUBLISH_TIME"),
        *[F.col(f"_P.{c}").alias(c) for c in extra],
    )


def message_rejects(messages: DataFrame, event_types: list[str] | None = None) -> DataFrame:
    """Messages that cannot be decoded or parsed, with the first failing check.

    With ``event_types``, a well-formed message of any other EVENT_TYPE is
    also rejected, with REASON 'event_type'.
    """
    checked = _checked(messages)
    if event_types:
        checked = checked.withColumn("REASON", F.coalesce(
            F.col("REASON"),
            F.when(~F.col("_P.EVENT_TYPE").cast("string").isin(event_types), F.lit("event_type"))))
    return _rows_where(checked, F.col("REASON").isNotNull(), F.col("MESSAGE_ID"), F.col("TOPIC"),
                       F.col("VALUE"), F.col("PUBLISH_TIME"), F.col("REASON"))


def dedup_redelivered(messages: DataFrame) -> DataFrame:
    """One row per MESSAGE_ID (redelivered copies are identical)."""
    return messages.dropDuplicates(["MESSAGE_ID"])


def union_event_streams(parsed: DataFrame) -> DataFrame:
    """The arrived stream and the departed stream merged, duplicates kept."""
    return parsed.filter(F.col("TOPIC").isin("arrived", "departed"))


def _with_lag(parsed: DataFrame) -> DataFrame:
    lag = (F.unix_micros(F.col("PUBLISH_TIME")) - F.unix_micros(F.col("EVENT_TIME"))) / 1e6
    return parsed.withColumn("LAG_SECONDS", lag.cast("double"))


def late_message_report(parsed_unique: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages published more than ``late_after`` seconds after their event time."""
    return _with_lag(parsed_unique).filter(F.col("LAG_SECONDS") > late_after).select(
        "MESSAGE_ID", "TOPIC", "EVENT_TIME", "PUBLISH_TIME", "LAG_SECONDS")


def delivery_latency_by_topic(parsed_unique: DataFrame,
                              late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic: message count, min, mean and max lag, and late messages."""
    lag = F.col("LAG_SECONDS")
    return _with_lag(parsed_unique).groupBy("TOPIC").agg(
        F.count(F.lit(1)).alias("N_MESSAGES"),
        F.min(lag).alias("MIN_LAG"),
        F.avg(lag).alias("AVG_LAG"),
        F.max(lag).alias("MAX_LAG"),
        F.sum(F.when(lag > late_after, 1).otherwise(0)).cast("long").alias("N_LATE"),
    )

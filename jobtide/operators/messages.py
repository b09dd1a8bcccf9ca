"""Operators over the posting topic as a message source delivers it.

Input rows have the column layout of Spark's Kafka source: ``key`` and
``value`` bytes plus ``topic``, ``partition``, ``offset`` and ``timestamp``.
Every operator here is a projection or a single keyed aggregation, so it runs
the same over a batch read of the topic and over a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import messages as msg

# Separators of places inside one address: line feed, carriage return,
# ampersand, comma and hyphen.  A run of them becomes one split point.
ADDRESS_SEPARATORS = r"[\n\r&,\-]+"
SPLIT_MARK = "|"

SECONDS_PER_DAY = 86400
# The boards are Vietnamese, so the calendar day of a message is taken in UTC+7.
LOCAL_OFFSET_SECONDS = 7 * 3600


def decode_postings(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode each message value into the eight typed posting fields.

    One row per message, resent copies included.  A value that is not one
    complete JSON object gives all eight fields NULL; a field of the wrong JSON
    type is NULL on its own; unknown fields are ignored.
    """
    return msg.decode(messages, msg.POSTING_FIELDS, keep)


def location_fragments(address: Column) -> Column:
    """The address split into places, each with edge spaces (U+0020) trimmed."""
    marked = F.regexp_replace(address, ADDRESS_SEPARATORS, SPLIT_MARK)
    return F.transform(F.split(marked, r"\|", -1), lambda part: F.trim(part))


def explode_locations(postings: DataFrame) -> DataFrame:
    """One row per location fragment of each posting's address.

    Empty fragments are kept as '' and repeated ones each give a row; a NULL
    address gives no row, which drops undecodable messages from the reports.
    """
    return postings.select(
        "*", F.posexplode(location_fragments(F.col("address"))).alias("fragment_no", "address_cleaned")
    )


def bad_posting_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a usable posting, with the reason.

    ``not_json`` when the value is not one complete JSON object, ``bad_field``
    when a posting field has the wrong JSON type, ``missing_field`` when one of
    the eight fields is absent.  Clean messages give no row.
    """
    return msg.problems(messages, ("partition", "offset", "value"))


def duplicate_posting_messages(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, grouped by exact key and value bytes.

    One keyed aggregation with map-side partial aggregation, so a message
    resent very many times collapses before the shuffle.
    """
    first = F.struct("timestamp", "partition", "offset")
    return (
        messages.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.min(first).alias("_first"),
        )
        .where(F.col("copies") >= 2)
        .select("key", "value", "copies", "first_timestamp", "last_timestamp", F.col("_first.offset").alias("first_offset"))
    )


def message_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC+7, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor((F.unix_seconds(ts) + LOCAL_OFFSET_SECONDS) / SECONDS_PER_DAY).cast("int")
    )


def late_posting_messages(messages: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Postings published more than ``max_lag_days`` after their collection day."""
    decoded = decode_postings(messages, keep=("partition", "offset", "timestamp"))
    return (
        decoded.select(
            "partition",
            "offset",
            "query_day",
            message_day(F.col("timestamp")).alias("message_day"),
        )
        .withColumn("lag_days", F.datediff("message_day", "query_day"))
        .where(F.col("query_day").isNotNull() & (F.col("lag_days") > max_lag_days))
    )

"""Change messages: decoding, routing and refresh requests.

A message carries string attributes and a body of bytes.  Routing reads the
``event-type`` and ``table-name`` attributes; the body must be UTF-8 JSON.
Brokers redeliver: copies share a ``message_id`` and count once.  Bad bodies
are set aside with a status instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.text import attribute, body_status, body_text

EVENT_TYPE_KEY = "event-type"
TABLE_NAME_KEY = "table-name"
REFRESH_EVENT_TYPE = "dbt"
POLL_MINUTE = 10


def decode(messages: DataFrame) -> DataFrame:
    """Routing attributes, body status (ok, bad_utf8, bad_json) and decoded body per message row."""
    status = body_status(F.col("data"))
    return messages.select(
        "message_id", "publish_time",
        attribute(F.col("attributes"), EVENT_TYPE_KEY).alias("event_type"),
        attribute(F.col("attributes"), TABLE_NAME_KEY).alias("table_name"),
        status.alias("status"),
        F.when(status == F.lit("ok"), body_text(F.col("data"))).alias("body"),
        "data",
    )


def decode_distinct(messages: DataFrame) -> DataFrame:
    """One decoded row per message id; redelivered copies are identical and collapse."""
    return decode(messages.dropDuplicates(["message_id"])).drop("data")


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with the number of copies."""
    return (
        messages.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("publish_time").alias("publish_time"),
            F.first(attribute(F.col("attributes"), TABLE_NAME_KEY)).alias("table_name"),
        )
        .where(F.col("copies") > 1)
        .select("message_id", "publish_time", "table_name", "copies")
    )


def next_poll(publish_time: Column, minute: int = POLL_MINUTE) -> Column:
    """The first hourly poll at ``minute`` past the hour strictly after ``publish_time``."""
    shifted = publish_time - F.expr(f"INTERVAL {minute} MINUTES")
    return F.date_trunc("hour", shifted) + F.expr(f"INTERVAL {60 + minute} MINUTES")


def routable(decoded: DataFrame) -> DataFrame:
    """Messages asking for a refresh: refresh event type and a non-empty table name."""
    return decoded.where(
        (F.col("event_type") == F.lit(REFRESH_EVENT_TYPE))
        & F.col("table_name").isNotNull()
        & (F.col("table_name") != F.lit(""))
    )


def request_rows(decoded: DataFrame, models: DataFrame) -> DataFrame:
    """(poll_time, name, message_id) for valid messages naming an eligible model.

    ``models`` has the eligible model ``name`` column; names match exactly.
    """
    valid = routable(decoded.where(F.col("status") == F.lit("ok")))
    matched = valid.join(models.select(F.col("name").alias("table_name")).distinct(), "table_name", "left_semi")
    return matched.select(
        next_poll(F.col("publish_time")).alias("poll_time"), F.col("table_name").alias("name"), "message_id"
    ).dropDuplicates(["poll_time", "name", "message_id"])


def count_requests(rows: DataFrame) -> DataFrame:
    """One refresh request per (poll, model) with its number of distinct messages."""
    return rows.groupBy("poll_time", "name").agg(F.count_distinct("message_id").alias("messages"))


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add the landing position of each row: file modification time, file path and row index.

    Landed files are appended in arrival order and rows within a file keep
    it, so this position is the order in which a file stream sees the rows.
    """
    return messages.select(
        "*",
        F.col("_metadata.file_modification_time").alias("arrival_file_time"),
        F.col("_metadata.file_path").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )


def late_arrivals(
    landed: DataFrame, delay_seconds: int = 600, window_seconds: int = 3600, chunk_rows: int = 100_000
) -> DataFrame:
    """Landed rows that arrive after the event-time watermark has passed their window.

    Event time is ``publish_time``; arrival order is the landing position
    (see ``with_arrival_order``).  When a row arrives, the watermark is the
    greatest event time of all earlier arrivals minus ``delay_seconds``; the
    row is late when its window ``[start, start + window_seconds)`` ended at
    or before that watermark, so a streaming aggregation with that
    watermark would drop it.  Redelivered copies landing long after their
    publish time are the typical case.

    The running maximum is computed within chunks of ``chunk_rows`` landed
    rows and carried across chunks through a small per-chunk table, so no
    task sees all rows.  One row per (window_start, table_name) with late
    rows: their count, distinct messages, the greatest lateness in seconds
    and the first and last late arrival position.
    """
    rows = landed.select(
        "message_id", "publish_time", attribute(F.col("attributes"), TABLE_NAME_KEY).alias("table_name"),
        "arrival_file_time", "arrival_file", "arrival_row",
        (F.col("arrival_row") / F.lit(chunk_rows)).cast("long").alias("__chunk"),
        F.unix_micros("publish_time").alias("__e"),
    )
    chunk_keys = ["arrival_file_time", "arrival_file", "__chunk"]
    chunks = rows.groupBy(*chunk_keys).agg(F.max("__e").alias("__chunk_max"))
    carried = chunks.withColumn(
        "__before",
        F.max("__chunk_max").over(Window.orderBy(*chunk_keys).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*chunk_keys, "__before")
    within = Window.partitionBy(*chunk_keys).orderBy("arrival_row").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("__earlier", F.max("__e").over(within)).join(carried, chunk_keys, "left")
    watermark = F.greatest(F.col("__earlier"), F.col("__before")) - F.lit(delay_seconds * 1_000_000)
    width = window_seconds * 1_000_000
    window_start = F.floor(F.col("__e") / F.lit(width)).cast("long") * F.lit(width)
    late = seen.withColumns({"__wm": watermark, "__ws": window_start, "__we": window_start + F.lit(width)}).where(
        F.col("__wm").isNotNull() & (F.col("__we") <= F.col("__wm"))
    )
    return late.groupBy(F.timestamp_micros("__ws").alias("window_start"), "table_name").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("message_id").alias("late_messages"),
        (F.max(F.col("__wm") - F.col("__we")) / F.lit(1_000_000.0)).alias("max_lateness_seconds"),
        F.min("arrival_row").alias("first_late_row"),
        F.max("arrival_row").alias("last_late_row"),
    )

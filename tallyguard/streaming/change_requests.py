"""Change messages to hourly refresh requests, as a stream.

Each micro-batch decodes its messages, sets undecodable bodies aside in a
quarantine log with their raw bytes, and writes the (poll, model, message)
triples of valid, routable messages naming an eligible model.  Requests are
counted when read, so a message id delivered in several batches counts
once, and every batch folder is overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators.messages import count_requests, decode, request_rows
from tallyguard.streaming.batchlog import read_log, run_available, write_batch

REQUEST_ROWS = "poll_time timestamp, name string, message_id bigint"
QUARANTINE_ROWS = "message_id bigint, publish_time timestamp, status string, data binary"


def stream_change_requests(spark: SparkSession, messages: DataFrame, models: DataFrame, area: str) -> DataFrame:
    """Run the request stream over everything available and return the request counts.

    ``messages`` is a streaming DataFrame of landed messages; ``models`` a
    static DataFrame of eligible model names.
    """
    requests_path = f"{area}/requests"
    quarantine_path = f"{area}/quarantine"
    names = models.select("name").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            bad = decoded.where(F.col("status") != F.lit("ok")).select("message_id", "publish_time", "status", "data")
            write_batch(bad, quarantine_path, batch_id)
            write_batch(request_rows(decoded, names), requests_path, batch_id)
        finally:
            decoded.unpersist()

    run_available(messages, handle, f"{area}/checkpoint")
    return count_requests(read_log(spark, requests_path, REQUEST_ROWS))

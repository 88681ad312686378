"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm.scratch import Scratch


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text with every run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x09-\\x0D][\\x20\\x09-\\x0D]*|\\x20[\\x20\\x09-\\x0D]+", " "), 256)


class DigestIndex:
    """The digests of all texts seen so far, with the id that stands for each.

    The index is a Parquet table in ``path``, bucketed and sorted by digest, so
    a new batch is compared by a sort-merge join that never shuffles or sorts
    the index.  ``buckets`` is fixed when the folder is first used; pick it so
    that a bucket of the final index fits a task.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int, id_type: str = "bigint"):
        self._name, self._buckets = name, buckets
        self._spark = spark
        self._path = path
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` (digest STRING, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def table(self) -> DataFrame:
        return self._spark.table(f"`{self._name}`")

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None, batch: str | None = None
    ) -> DataFrame:
        """Mark the rows of a batch whose text is new, and add those texts to the index.

        Returns a row per input row: the id column, ``keep_id`` (the id that
        stands for the text: the indexed one, else the smallest of the batch),
        ``group_size`` (rows of the batch with this text), ``kept`` and
        ``text_sha256``.  One row of each new text is kept, also where rows repeat
        both id and text.  Rows without an id yield to those with one, and share
        the null id otherwise.  ``row_col`` names a column of longs that tell the
        rows apart; it is returned too, so that the kept rows can be looked up.
        ``batch`` names the batch, so that it can be run again: texts that it added
        before are new to it once more, and are not added twice.
        """
        scratch = Scratch(self._spark, "digests")
        row = F.col(f"`{row_col}`") if row_col else F.monotonically_increasing_id()
        hashed = scratch.keep(
            docs.select(F.col(f"`{id_col}`").alias("id"), text_digest(F.col(f"`{text_col}`")).alias("digest"), row.alias("row"))
        )
        first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
        groups = hashed.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
        earlier = self.table().where(~F.col("batch").eqNullSafe(F.lit(batch))) if batch else self.table()
        fresh = groups.join(earlier, "digest", "left_anti")
        new = scratch.keep(fresh.select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row")))
        known = groups.join(earlier, "digest").select("digest", "keep_id", "group_size", F.lit(None).cast("long").alias("keep_row"))
        first_seen = groups.join(new, "digest").select("digest", "keep_id", "group_size", "keep_row")
        decided = scratch.keep(known.union(first_seen))
        added = new.join(self.table(), "digest", "left_anti") if batch else new
        (
            added.select("digest", "keep_id", F.lit(batch).cast("string").alias("batch"))
            .repartition(self._buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .option("path", self._path)
            .bucketBy(self._buckets, "digest")
            .sortBy("digest")
            .saveAsTable(f"`{self._name}`")
        )
        return hashed.join(decided, "digest").select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("row").eqNullSafe(F.col("keep_row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
            *([F.col("row").alias(row_col)] if row_col else []),
        )

"""The corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is written and read again
as the next stage's documents.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm.jobs import new_digest_index, read_table, tokenizer_file
from tallyguard.llm.minhash import near_duplicates
from tallyguard.llm.packing import pack_documents
from tallyguard.llm.scratch import Scratch
from tallyguard.llm.secrets import without_secrets
from tallyguard.llm.toxicity import train_toxicity, without_toxic

TOXIC = 0.7


def numbered(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, str]:
    """The documents with a number for each row, as ids may repeat or be missing, and the name of that column."""
    name = "row_number"
    while name in docs.columns:
        name += "_"
    return scratch.keep(docs.withColumn(name, F.monotonically_increasing_id())), name


def without(rows: DataFrame, rejected: DataFrame, number: str) -> DataFrame:
    """The numbered documents that are not among the rejected, without their numbers."""
    return rows.join(rejected, number, "left_anti").drop(number)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity below 0.7."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")), TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the smallest id."""
    scratch = Scratch(spark, "copies")
    rows, number = numbered(docs, scratch)
    decided = new_digest_index(spark, docs.schema["doc_id"].dataType.simpleString()).deduplicate(rows, row_col=number)
    return without(rows, scratch.keep(decided.where("not kept").select(number)), number)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    scratch = Scratch(spark, "near_copies")
    rows, number = numbered(docs, scratch)
    found = near_duplicates(rows, number).select(number, "component_id")
    groups = scratch.keep(found.join(rows.select(number, "doc_id"), number))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number))
    kept = scratch.keep(groups.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{number}").alias(number)))
    return without(rows, scratch.keep(groups.join(kept, number, "left_anti").select(number)), number)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in every text; all documents stay."""
    masked = without_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' token pieces in sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("minhash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs

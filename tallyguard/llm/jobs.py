"""The corpus operators applied to the tables of a data folder, with production parameters.

Each job is a function of (spark, data folder) and covers every row and whole text of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm.alignment import align_tokenizers
from tallyguard.llm.bpe import token_digests
from tallyguard.llm.digests import DigestIndex
from tallyguard.llm.filters import failed_filters, filter_interactions
from tallyguard.llm.forest import near_duplicate_vectors
from tallyguard.llm.licenses import license_notices
from tallyguard.llm.minhash import near_duplicates
from tallyguard.llm.packing import pack_documents
from tallyguard.llm.passages import without_passages
from tallyguard.llm.quality import score_quality, train_quality
from tallyguard.llm.repeats import without_repeated_bytes
from tallyguard.llm.secrets import KINDS, secret_spans
from tallyguard.llm.toxicity import score_toxicity, train_toxicity
from tallyguard.llm.training import held_out
from tallyguard.session import fresh_path

#: Buckets of a new digest index: at 20 bytes of Parquet a digest, each holds some 100 MB for 10 billion texts.
INDEX_BUCKETS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of a folder, by default the one in the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def new_digest_index(spark: SparkSession, id_type: str = "bigint") -> DigestIndex:
    """An empty index in a folder of its own below the work folder."""
    path = fresh_path(spark, "llm/digest_index")
    return DigestIndex(spark, "digest_index_" + path.rpartition("-")[2], path, INDEX_BUCKETS, id_type)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_notices(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; 0.3 or more is good."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return _with_prediction(score_quality(docs, model), held_out("doc_id", 5, 0), 0.3)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with three quarters of their five-word shingles in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus, with the number of characters removed and the passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return without_passages(docs, passages_col="passages").select("doc_id", "text", removed.alias("n_removed"), "passages")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, found while filling a new digest index."""
    return new_digest_index(spark).deduplicate(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets by kind in every document, a digest of the patterns' spans, and all spans."""
    found = secret_spans(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(of(*KINDS[3:])).cast("long").alias("n_random"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; 0.7 or more is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _with_prediction(score_toxicity(docs, model), held_out("doc_id", 3, 1), 0.7)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of every document's byte-level BPE ids, and of the text decoded from them."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere in strings of 200 bytes, and a digest of what is left."""
    return without_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, in all their orders, and which labelled documents that costs."""
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id"))
    marked = labels.agg(*(F.max(F.col(c) == 1).alias(c) for c in ("quality", "toxic")))
    failures = failed_filters(read_table(spark, data_dir, "documents")).join(marked, "id", "left")
    return filter_interactions(failures, {"good_lost": "quality", "toxic_lost": "toxic"})


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer fit together in every document."""
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(read_table(spark, data_dir, "documents"), *files)


def _with_prediction(scores: DataFrame, kept_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select("doc_id", kept_out.alias("held_out"), "score", predicted.alias("predicted"))

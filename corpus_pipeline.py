"""Prepares a folder's documents for training, stage by stage.

Every stage takes ``(spark, docs, folder)``, works on all that the stage
before it kept, and is stored before the next one begins.  All but the last
return the columns of ``documents``; the last returns the documents' token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroll.llm import bloom, byte_bpe, decontamination, exact_copies, jaccard_join, quality_model
from mailroll.llm.queries import MIN_QUALITY, read_table, vocabulary
from mailroll.llm.shared_files import new_folder, stored


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier rejects, row by row; a null text is judged as an empty one."""
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_model.scorer(model)(F.col("text").cast("string")) >= MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of those with the same text, the one with the largest id; null counts as empty."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of similar texts, the one with the smallest id.

    Rows that share an id stay or go together; rows without an id stay.
    """
    classes = jaccard_join.near_duplicate_classes(docs)
    return bloom.drop_ids(docs, classes.where("component_id <> doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a passage of a benchmark item, with all rows of their ids; rows without an id stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the digest of what they decode to; a null text has no tokens."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    # Stored in between, so that no task needs a Python process for encoding and one for decoding at once.
    decoded = byte_bpe.decode(stored(byte_bpe.encode(docs, ranks)), ranks)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is kept in the session's shared folder."""
    docs, target = read_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs

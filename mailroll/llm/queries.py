"""Jobs over a folder of tables, one for each operator on training data.

Each takes ``(spark, folder)``, where ``folder`` holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``, and returns
what its operator found, with digests in place of long values.  Vocabularies
are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailroll.llm import (
    bloom, byte_bpe, curriculum, decontamination, domain_score, exact_copies, jaccard_join, lexical_search, licence_scan, quality_model, token_alignment,
    token_files, url_filter, web_archive,
)
from mailroll.llm.shared_files import stored

#: Documents from this score on count as of quality.
MIN_QUALITY = 0.3

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Weights of the sources, in turn, at the beginning and the end of the training; their means are 3, 1 and 2.
SOURCE_WEIGHTS = [(4.0, 2.0), (1.0, 1.0), (1.0, 3.0)]
#: Words that the mix takes in all, and most from one source, as multiples of what there is.
MIX_SHARE = 1.5
MAX_REPEATS = 2

#: Capture time that archived pages carry; the pages table has none.
CAPTURE_DATE = "2026-01-01T00:00:00Z"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    scores = quality_model.score(docs.withColumn("held_out", quality_model.held_out()), model, keep=["doc_id", "held_out"])
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_domain(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled as good and harmless than like the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    marked = bloom.mark_ids(docs, good, "target")
    return domain_score.score_domain(marked, domain_score.count_models(marked))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides on every page's URL, and how."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar texts that every document is in."""
    return jaccard_join.near_duplicate_classes(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are part of benchmark passages, and whose."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_scan.find_licences(read_table(spark, folder, "documents"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to compressed files and reads them back."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents with byte-level BPE and decodes them again."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads the records back."""
    archive = web_archive.write_archive(read_table(spark, folder, "pages"), date=CAPTURE_DATE)
    return archive.records().select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Puts all documents in a training order by their sources' weights; how many words of each are taken."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(SOURCE_WEIGHTS)))
    points = F.array(*(
        F.array(*(F.struct(F.lit(time).alias("time"), F.lit(weight).alias("weight")) for time, weight in zip((0.0, 1.0), weights))) for weights in SOURCE_WEIGHTS
    ))
    schedules = docs.select("source").distinct().select("source", F.get(points, turn).alias("points"))
    order = stored(curriculum.mix_sources(docs, schedules, share=MIX_SHARE, max_repeats=MAX_REPEATS))
    once = order.where(F.coalesce("use", F.lit(1)) == 1)
    return once.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    docs = read_table(spark, folder, "documents")
    aligned = stored(token_alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")))
    return token_alignment.rate_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "n_overlaps",
    )


def found_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))

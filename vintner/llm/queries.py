"""Corpus reports over a data folder: each applies one operator to a whole table and digests its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.llm import (
    bpe, collocations, jaccard_join, line_dedup, paragraph_sketch, phrase_index, secret_scan, sharding, toxicity, url_rules, warc,
)
from vintner.sources.lake import Lake

#: Host, path and verdict of the rules that pages are judged by unless others are given.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal payloads once, and what reading the archives back gives."""
    records = warc.read_archives(warc.write_archives(Lake(spark, folder).pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards with equal row counts, copies of a text together."""
    return sharding.balanced_shards(Lake(spark, folder).documents, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw the labels of held-out documents."""
    lake = Lake(spark, folder)
    model = toxicity.train(lake.documents, lake.labels.where(~toxicity.held_out()))
    scored = toxicity.score(lake.documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how alike it finds an edited version and the next document."""
    return paragraph_sketch.compare_edits(Lake(spark, folder).documents)


def token_round_trip(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    vocabulary = bpe.load_vocabulary(vocabulary_path or bpe.default_vocabulary_path())
    docs = Lake(spark, folder).documents.select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's overlap with the benchmark items in shared runs of 13 words."""
    lake = Lake(spark, folder)
    return phrase_index.contamination(lake.documents, lake.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once lines held by earlier documents are gone."""
    docs = Lake(spark, folder).documents.select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group: word 3-grams, similarity 0.9 or more."""
    return jaccard_join.near_duplicate_groups(Lake(spark, folder).documents, n=3, threshold_pct=90)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys, hex keys or other random tokens."""
    return secret_scan.secrets(Lake(spark, folder).documents).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("known").cast("binary"), 256).alias("base_sha256"), "spans"
    )


def page_verdicts(spark: SparkSession, folder: str, rules: list[tuple[str, str, str]] = PAGE_RULES) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    return url_rules.url_verdicts(Lake(spark, folder).pages.select("page_id", "url"), listed).drop("url")


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 word sequences of each language that most belong together."""
    return collocations.collocations(Lake(spark, folder).documents)

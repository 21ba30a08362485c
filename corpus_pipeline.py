"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables.  ``run`` writes every stage's result under the session's
shared checkpoint folder and reads it back, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vintner.llm import bpe, jaccard_join, line_dedup, phrase_index, toxicity
from vintner.session import new_work_dir
from vintner.sources.lake import Lake


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under 0.3."""
    return toxicity.without_toxic(docs, Lake(spark, sf_dir).labels)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; the length column follows the text."""
    return line_dedup.rewritten(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.one_per_group(docs, n=5, threshold_pct=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    return phrase_index.without_contaminated(docs, Lake(spark, sf_dir).benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids (``ids``)."""
    return bpe.encode(docs, bpe.load_vocabulary(bpe.default_vocabulary_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a data folder after all stages."""
    docs = Lake(spark, sf_dir).documents
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

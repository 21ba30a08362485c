"""Finding benchmark passages in a corpus through a positional inverted index.

Each query passage is cut into windows of consecutive words.  A window can only
occur where its rarest pair of adjacent words does, so the index terms are such
pairs (the lists of two words intersected at offset 1) and only the rarest pair
of some window gets postings: one row per occurrence with its document, position
and the words around it.  Postings meet the windows in a join on the term, and
the neighbours on both sides, aligned at the shared pair, tell how far document
and passage agree.  A passage of one word is looked up by that word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.llm.frequencies import corpus_frequencies
from vintner.llm.frequencies import slots as counters
from vintner.llm.textbytes import ALPHANUMERIC, Words, ngrams, row_numbers, split_words, text_bytes, text_slices
from vintner.session import shared_dir

#: Bits of the tables that tell tasks which terms are asked for (1 MB each while in use).
TERM_SLOTS = 1 << 20
ABSENT = 0


def _around(words: Words, at: np.ndarray, reach: int) -> np.ndarray:
    """32-bit hashes of the ``reach`` words on both sides of each word, 0 beyond its text."""
    rows = row_numbers(words.first)[at]
    places = at[:, None] + np.arange(-reach, reach + 1)
    inside = (places >= words.first[rows][:, None]) & (places < words.first[rows + 1][:, None])
    short = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return np.where(inside, short[np.clip(places, 0, len(short) - 1)], ABSENT).astype(np.uint32)


def _blobs(matrix: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in matrix], pa.binary())


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every word that has a successor in its text, by number, and the hash of both."""
    last = np.zeros(len(words.hashes) + 1, bool)
    last[words.first[1:] - 1] = True
    return np.flatnonzero(~last[:-1]), ngrams(words, 2, short_whole=False)[0]


def _rarest(ranks: np.ndarray, window: int) -> set[int]:
    """Positions of the rarest pair of each window of a passage, given the ranks of its pairs."""
    size = min(window - 1, len(ranks))
    return {i + int(np.argmin(ranks[i : i + size])) for i in range(len(ranks) - size + 1)}


def window_terms(items: DataFrame, weights: np.ndarray, window: int) -> DataFrame:
    """The rarest word pair of every window: ``term``, ``item_id``, words ``around`` it and the window's ``size``."""
    shared = items.sparkSession.sparkContext.broadcast(weights)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                data, offsets = text_bytes(batch.column(1).slice(start, stop - start))
                words = split_words(data, offsets, ALPHANUMERIC)
                terms = words.hashes.copy()
                at_pair, pairs = _pairs(words)
                terms[at_pair] = pairs
                # Ties between equally common pairs fall alike wherever the window stands.
                rank = shared.value[counters(terms)].astype(np.float64) + (terms >> np.uint64(12)) / 2.0**53
                at, sizes = [], []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    picked = sorted(_rarest(rank[a : b - 1], window)) if b > a + 1 else [0] * (b - a)
                    at += [a + p for p in picked]
                    sizes += [min(window, b - a)] * len(picked)
                at = np.array(at, np.int64)
                ids = batch.column(0).slice(start, stop - start).take(pa.array(row_numbers(words.first)[at]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[at].view(np.int64)), ids, _blobs(_around(words, at, window - 1)), pa.array(sizes, pa.int32())],
                    ["term", "item_id", "around", "size"],
                )

    return items.select("item_id", "text").mapInArrow(
        rarest, f"term long, item_id {items.schema['item_id'].dataType.simpleString()}, around binary, size int"
    )


def postings(docs: DataFrame, asked_terms: DataFrame, reach: int) -> DataFrame:
    """One row per occurrence in ``docs`` of one of ``asked_terms``: ``term``, ``doc``, ``text_hash``, ``place``, ``here``.

    What is asked for reaches the tasks as bit tables of fixed size, one for pairs
    and one for single words, so some rows of other terms may come along; the join
    on ``term`` drops them.
    """
    asked = np.zeros((2, TERM_SLOTS), bool)
    slot = F.col("term").bitwiseAND(TERM_SLOTS - 1).cast("int")
    for row in asked_terms.select((F.col("size") == 1).cast("int").alias("single"), slot.alias("slot")).distinct().collect():
        asked[row.single, row.slot] = True  # at most twice TERM_SLOTS small rows
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(asked, axis=1))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs_asked, words_asked = np.unpackbits(shared.value, axis=1).view(bool)
        any_word = words_asked.any()
        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                words = split_words(*text_bytes(part.column(2)), ALPHANUMERIC)
                at, terms = _pairs(words)
                kept = pairs_asked[counters(terms, TERM_SLOTS)]
                at, terms = at[kept], terms[kept]
                if any_word:
                    single = np.flatnonzero(words_asked[counters(words.hashes, TERM_SLOTS)])
                    at, terms = np.concatenate((at, single)), np.concatenate((terms, words.hashes[single]))
                rows = row_numbers(words.first)[at]
                for low in range(0, len(at), 50_000):
                    some = slice(low, low + 50_000)
                    picked = pa.array(rows[some])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(terms[some].view(np.int64)),
                            part.column(0).take(picked),
                            part.column(1).take(picked),
                            pa.array((at - words.first[rows])[some], pa.int64()),
                            _blobs(_around(words, at[some], reach)),
                        ],
                        ["term", "doc", "text_hash", "place", "here"],
                    )

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInArrow(occurrences, "term long, doc long, text_hash long, place long, here binary")


def passage_matches(docs: DataFrame, items: DataFrame, window: int = 13, proximity: bool = False) -> DataFrame:
    """Where passages of ``items`` (``item_id``, ``text``) occur in ``docs`` (``doc_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased.
    Each row names a document (``doc``, ``text_hash``: its id and the xxhash64 of its
    text), an item and the words from ``start`` up to ``stop`` that stand in windows
    both have.  An item of fewer than ``window`` words, but not none, is one window.
    With ``proximity``, ``exact`` false marks places where all words of a window
    stand within ``window - 1`` words of its rarest pair, in any order.  Repeated rows
    give repeated matches; null and empty texts match nothing.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    terms = window_terms(items, corpus_frequencies(docs, 2, ALPHANUMERIC), window).distinct().checkpoint()
    # Stored in between: two Python steps in one task would double an executor's Python workers, which stay for later jobs.
    met = postings(docs, terms, window - 1).join(terms, "term").select("doc", "text_hash", "item_id", "place", "here", "around", "size").checkpoint()
    item_type = items.schema["item_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "text_hash", "item_id", "start", "stop", "exact"]
        for batch in batches:
            if not batch.num_rows:
                continue
            here, there = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, 2 * window - 1) for k in ("here", "around")
            )
            place, size = batch.column("place").to_numpy(), batch.column("size").to_numpy()
            same = (here == there) & (there != ABSENT)
            right = np.cumprod(same[:, window - 1 :], axis=1).sum(axis=1)
            left = np.cumprod(same[:, window - 1 :: -1], axis=1).sum(axis=1)
            exact = left + right - 1 >= size
            start, stop = place - left + 1, place + right
            keep = exact
            if proximity:
                near = np.zeros(len(exact), bool)
                for i in np.flatnonzero(~exact).tolist():
                    close, w = set(here[i].tolist()), int(size[i])
                    near[i] = any(
                        ABSENT not in (span := there[i, a : a + w]) and close.issuperset(span.tolist()) for a in range(window - w, window)
                    )
                start, stop = np.where(near, np.maximum(place - window + 1, 0), start), np.where(near, place + window, stop)
                keep = exact | near
            kept = pa.array(keep)
            columns = [batch.column("doc"), batch.column("text_hash"), batch.column("item_id"), pa.array(start, pa.int64()), pa.array(stop, pa.int64()), pa.array(exact)]
            yield pa.RecordBatch.from_arrays(columns, names).filter(kept)

    return met.mapInArrow(align, f"doc long, text_hash long, item_id {item_type}, start long, stop long, exact boolean")


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.zeros(0, np.int64)]
            for start, stop in text_slices(batch.column(2)):
                words = split_words(*text_bytes(batch.column(2).slice(start, stop - start)), ALPHANUMERIC)
                counts.append(np.diff(words.first))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(counts), pa.int64())], ["doc_id", "text_hash", "n_words"]
            )

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInArrow(count, "doc_id long, text_hash long, n_words long")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """How much of each document stands in passages of ``items``.

    One row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words
    inside any shared window), ``item_ids`` (the items found, as sorted strings; those
    without an id are left out) and ``contaminated``: at least one word in ``share`` is
    hit.  A null or empty text has no words and is clean.
    """
    hits = passage_matches(docs, items, window).drop("exact").distinct().checkpoint()
    doc = ["doc", "text_hash"]
    # One row per hit word keeps overlapping matches from counting twice.
    words = hits.select(*doc, F.explode(F.sequence("start", F.col("stop") - 1)).alias("word")).distinct().groupBy(*doc).agg(F.count(F.lit(1)).alias("n_hit"))
    found = hits.groupBy(*doc).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    per_doc = words.withColumnsRenamed({"doc": "d", "text_hash": "h"}).join(
        found, F.col("d").eqNullSafe(F.col("doc")) & (F.col("h") == F.col("text_hash"))
    ).select("d", "h", "n_hit", "item_ids")
    counted = _word_counts(docs)
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.join(per_doc, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """``docs`` without the documents that :func:`contamination` marks; all columns stay."""
    marked = contamination(docs, items, window, share).where("contaminated").select(
        F.col("doc_id").alias("_marked"), F.col("text_hash").alias("_marked_text")
    ).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(marked["_marked"]) & (F.xxhash64(docs["text"]) == marked["_marked_text"])
    return docs.join(marked, same, "left_anti")

"""Dropping lines that other documents already hold.

A corpus mostly consists of lines that occur once, so comparing all of them by
a shuffle would move the corpus.  Instead every task marks the hashes of its
lines in two Bloom filters, "seen" and "seen again"; joined over all tasks, the
second filter names every repeated line and a few others.  Only those suspects
are shuffled, as digests, to confirm the repeat and to find its first document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintner.llm.frequencies import SLICES, merged_table, table_slices
from vintner.llm.textbytes import SPACED, hash_runs, mix, text_bytes, text_slices
from vintner.session import shared_dir

#: Bits of each filter (4 MB). More distinct lines than about a tenth of it only mean more suspects to confirm.
FILTER_BITS = 1 << 25
LAST = 2**63 - 1


class Lines:
    """The lines of several texts as byte ranges, each with the range of its key (the line without outer blanks)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == 10)
        rows = np.searchsorted(offsets, breaks, "right") - 1
        self.row = np.concatenate((np.arange(len(offsets) - 1), rows))
        self.starts = np.concatenate((offsets[:-1], breaks + 1))
        order = np.lexsort((self.starts, self.row))
        self.row, self.starts = self.row[order], self.starts[order]
        last = np.concatenate((self.row[1:] != self.row[:-1], [True]))
        self.ends = np.where(last, offsets[self.row + 1], np.concatenate((self.starts[1:] - 1, [0])))
        filled = np.flatnonzero(SPACED[data])
        low, high = np.searchsorted(filled, self.starts), np.searchsorted(filled, self.ends)
        some = high > low
        self.key_starts, self.key_ends = self.starts.copy(), self.starts.copy()
        self.key_starts[some], self.key_ends[some] = filled[low[some]], filled[high[some] - 1] + 1
        upto = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        self.key_chars = upto[self.key_ends] - upto[self.key_starts]
        self.first = np.searchsorted(self.row, np.arange(len(offsets)))


def _spots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.uint64(FILTER_BITS - 1)
    return (hashes & last).astype(np.int64), ((hashes >> np.uint64(32)) & last).astype(np.int64)


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set in a packed filter."""
    p, q = _spots(hashes)
    return ((bits[p >> 3] >> (p & 7).astype(np.uint8)) & (bits[q >> 3] >> (q & 7).astype(np.uint8)) & 1).astype(bool)


def _add(bits: np.ndarray, hashes: np.ndarray) -> None:
    for at in _spots(hashes):
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))


def repeated_line_filter(docs: DataFrame, min_chars: int) -> np.ndarray:
    """Packed bits of a Bloom filter that holds the hash of every line found in two documents or more."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(FILTER_BITS // 8, np.uint8), np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                data, offsets = text_bytes(batch.column(0).slice(start, stop - start))
                lines = Lines(data, offsets)
                long = lines.key_chars >= min_chars
                hashes = hash_runs(data, lines.key_starts[long], lines.key_ends[long])
                # A line repeated inside one document counts once.
                _, kept = np.unique(mix(hashes + mix(lines.row[long].astype(np.uint64))), return_index=True)
                hashes, counts = np.unique(hashes[kept], return_counts=True)
                _add(again, hashes[_holds(once, hashes) | (counts > 1)])
                _add(once, hashes)
        yield table_slices(np.concatenate([once.reshape(SLICES, -1), again.reshape(SLICES, -1)], axis=1))

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = a | b
        both[len(a) // 2 :] |= a[: len(a) // 2] & b[: len(a) // 2]  # found once by each is found again
        return both

    def found_again(cells: np.ndarray) -> np.ndarray:
        return cells[len(cells) // 2 :]

    return merged_table(docs.select("text").mapInArrow(mark, "slice int, cells binary"), np.uint8, join, found_again, FILTER_BITS // 8)


def _digest(line: bytes) -> bytes:
    return hashlib.blake2b(line.lower(), digest_size=16).digest()  # bytes.lower() touches A-Z alone


def surplus_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document that loses lines: ``doc_id`` (null reads as the greatest) and the digests of those lines' keys."""
    spark = docs.sparkSession
    shared_dir(spark)
    again = spark.sparkContext.broadcast(repeated_line_filter(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                ids = batch.column(0).slice(start, stop - start).to_numpy(zero_copy_only=False)
                data, offsets = text_bytes(batch.column(1).slice(start, stop - start))
                lines = Lines(data, offsets)
                long = np.flatnonzero(lines.key_chars >= min_chars)
                long = long[_holds(again.value, hash_runs(data, lines.key_starts[long], lines.key_ends[long]))]
                raw = data.tobytes()
                keys = [_digest(raw[a:b]) for a, b in zip(lines.key_starts[long].tolist(), lines.key_ends[long].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[lines.row[long]], pa.int64()), pa.array(keys, pa.binary())], ["doc", "key"])

    numbered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")
    found = numbered.mapInArrow(suspects, "doc long, key binary").checkpoint()
    repeated = found.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    repeated = repeated.select("key", "first").checkpoint()
    return found.join(repeated, "key").where("doc > first").groupBy("doc").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` whose ``text`` lost every line that a document of a smaller ``doc_id`` holds.

    Texts are split at line feeds; lines compare without outer blanks and with A-Z
    lower-cased, and keys under ``min_chars`` code points always stay, as do all
    lines of the first document holding a key.  ``n_lines`` and ``n_dropped`` are
    added and replace input columns of those names.  A null or empty text is one
    empty line, and a null text becomes empty.  Rows without a ``doc_id`` count as
    one document after all others; rows that share a ``doc_id`` count as one
    document.  Other columns pass through.
    """
    drops = surplus_lines(docs, min_chars)
    kept = docs.drop("n_lines", "n_dropped")
    names = kept.columns
    at = [n.lower() for n in names].index("text")
    joined = kept.join(drops, F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)) == drops["doc"], "left").select(
        *[kept[n] for n in names], drops["keys"].alias("_surplus_keys")
    )
    fields = [T.StructField(f.name, T.StringType() if i == at else f.dataType) for i, f in enumerate(kept.schema)]
    schema = T.StructType([*fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, keys in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
                lines = (text.as_py() or "").split("\n")
                gone = set(keys.as_py() or ())
                stay = [x for x in lines if not gone or len(k := x.strip(" \t\n\v\f\r")) < min_chars or _digest(k.encode()) not in gone]
                texts.append("\n".join(stay)), counts.append(len(lines)), dropped.append(len(lines) - len(stay))
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    return joined.mapInArrow(rewrite, schema)


def rewritten(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with the same columns after :func:`drop_repeated_lines`; ``n_chars``, if there, counts the new text.

    Documents that lose all their lines stay with an empty text.
    """
    out = drop_repeated_lines(docs, min_chars)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[out[c] for c in docs.columns])

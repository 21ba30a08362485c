"""How common each word or n-gram is over a whole corpus, in a table of fixed size, and how such tables of many tasks become one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vintner.llm.textbytes import ngrams, split_words, text_bytes, text_slices

COUNTER_BITS = 20
#: Pieces in which tasks hand on their tables. A batch of thousands of pieces must fit a task's memory.
SLICES = 1024


def slots(hashes: np.ndarray, size: int = 1 << COUNTER_BITS) -> np.ndarray:
    """The counter of each hash."""
    return (hashes & np.uint64(size - 1)).astype(np.int64)


def table_slices(table: np.ndarray) -> pa.RecordBatch:
    """The rows (``SLICES`` of them) of a task's table that hold anything, as ``slice`` and ``cells``."""
    filled = np.flatnonzero(table.any(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([table[i].tobytes() for i in filled], pa.binary())], ["slice", "cells"])


def merged_table(
    tables: DataFrame, kind: type, merge: Callable[[np.ndarray, np.ndarray], np.ndarray], finish: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """One table of ``size`` bytes from the ``tables`` of all tasks (see ``table_slices``), whose cells are of type ``kind``.

    Equal slices meet in one task, are merged two by two and finished there, so only the
    finished bytes reach the driver.  Slices that no task filled are zero.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                new = np.frombuffer(cells.as_buffer(), kind)
                held[at] = merge(held[at], new) if at in held else new.copy()
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array([finish(x).tobytes() for x in held.values()], pa.binary())], ["slice", "cells"])

    out = np.zeros((SLICES, size // SLICES), np.uint8)
    for row in tables.repartition("slice").mapInArrow(combine, "slice int, cells binary").collect():
        out[row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return out.reshape(-1)


def corpus_frequencies(docs: DataFrame, n: int, inside: np.ndarray) -> np.ndarray:
    """Occurrences of ``n``-word grams over every text of ``docs``, one byte per counter in quarter steps of log2.

    Hashes that share a counter share its count, so rare grams look a little too
    common, while what a notable share of documents holds stands out at any
    corpus size.  Tasks count on their own and their tables are summed slice by slice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint64)
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                data, offsets = text_bytes(batch.column(0).slice(start, stop - start))
                grams, _ = ngrams(split_words(data, offsets, inside), n)
                np.add.at(counts, slots(grams), np.uint64(1))
        yield table_slices(counts.reshape(SLICES, -1))

    def steps(total: np.ndarray) -> np.ndarray:
        return np.minimum(np.log2(total + 1.0) * 4, 255).astype(np.uint8)

    return merged_table(docs.select("text").mapInArrow(count, "slice int, cells binary"), np.uint64, np.add, steps, 1 << COUNTER_BITS)

"""A toxicity classifier: logistic regression fitted by FTRL-proximal over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintner.llm.textbytes import ALPHANUMERIC, mix, split_words, text_bytes, text_slices

#: Hashed features; also the bound on the weights sent to tasks (two 4 MB columns at most).
FEATURES = 1 << 20


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of rows: feature numbers of words, word pairs and pairs around one word, and their rows."""
    for start, stop in text_slices(column):
        words = split_words(*text_bytes(column.slice(start, stop - start)), ALPHANUMERIC)
        rows = np.repeat(np.arange(start, stop), np.diff(words.first))
        found, at = [words.hashes], [rows]
        for gap in (1, 2):
            near = rows[gap:] == rows[:-gap]
            pair = mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + mix(words.hashes[gap:]))
            found.append(pair[near]), at.append(rows[gap:][near])
        yield (np.concatenate(found) & np.uint64(FEATURES - 1)).astype(np.int32), np.concatenate(at)


def fit_ftrl(rows: list[np.ndarray], labels: list[int], alpha: float, l1: float, l2: float, epochs: int) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes; each row lists its distinct features.

    Every coordinate has its own learning rate, which falls with the gradients it
    has seen; ``l1`` keeps weights at exactly 0 until their evidence exceeds it.
    """
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    bias_z = bias_n = bias = 0.0
    for _ in range(epochs):
        for at, label in zip(rows, labels, strict=True):
            zi, ni = z[at], n[at]
            root = np.sqrt(ni)
            w = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((1 + root) / alpha + l2))
            bias = -bias_z * alpha / (1 + bias_n**0.5)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            after = np.sqrt(ni + g * g)
            z[at] = zi + g - (after - root) / alpha * w
            n[at] = ni + g * g
            bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n**0.5) / alpha * bias
            bias_n += g * g
    w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2))
    return w.astype(np.float32), float(bias)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, alpha: float = 1.0, l1: float = 8.0, l2: float = 0.0, epochs: int = 3
) -> tuple[np.ndarray, float]:
    """A model fitted on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Rows lacking either are
    ignored, and a document labelled twice is toxic if any label says so.  Without
    labelled texts every document scores alike.  Only the weights that are not zero
    leave the fitting task.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), docs["doc_id"] == sample["labelled"]).select("labelled", "toxic", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[np.ndarray] = [np.zeros(0, np.int32)] * batch.num_rows
            for found, rows in _features(batch.column(2)):
                order = np.argsort(rows, kind="stable")
                found, rows = found[order], rows[order]
                for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1):
                    if len(part):
                        made[rows[part[0]]] = np.unique(found[part])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(made, pa.list_(pa.int32()))], ["doc_id", "toxic", "at"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            marks += batch.column(0).to_pylist()
            rows += [x.values.to_numpy() for x in batch.column(1)]
        weights, bias = fit_ftrl(rows, marks, alpha, l1, l2, epochs)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([at.astype(np.int32).tobytes()]), pa.array([weights[at].tobytes()]), pa.array([bias])], ["at", "weight", "bias"])

    vectorised = texts.mapInArrow(vectors, "doc_id long, toxic int, at array<int>")
    # The sample is bounded, so one task can hold it; its order must not depend on the layout.
    ordered = vectorised.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", F.size("at"), F.hash("at"))
    model = ordered.select("toxic", "at").mapInArrow(fit, "at binary, weight binary, bias double").collect()
    weights = np.zeros(FEATURES, np.float32)
    for row in model:
        weights[np.frombuffer(row["at"], np.int32)] = np.frombuffer(row["weight"], np.float32)
    return weights, model[0]["bias"] if model else 0.0


def score(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic (0 to 1) of each whole text in the column ``name``.

    A null or empty text gets the score of a text without known features.  An
    input column called ``name`` is replaced; all others pass through.
    """
    weights, bias = model
    at = np.flatnonzero(weights)
    sent = docs.sparkSession.sparkContext.broadcast((at.astype(np.int32), weights[at], bias))
    kept = docs.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())])
    text = [c.lower() for c in kept.columns].index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, offset = sent.value
        weight = np.zeros(FEATURES, np.float64)
        weight[places] = values
        for batch in batches:
            total = np.full(batch.num_rows, offset)
            for found, rows in _features(batch.column(text)):
                known = weight[found] != 0
                # A feature counts once per text, as in training.
                pairs = np.unique(rows[known].astype(np.int64) * FEATURES + found[known])
                np.add.at(total, pairs // FEATURES, weight[pairs % FEATURES])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], schema.names)

    return kept.mapInArrow(apply, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed quarter of all ids, kept from training to measure the model."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` whose score stays under ``threshold``, judged by a model fitted on ``labels`` outside the held-out ids."""
    scored = score(docs, train(docs, labels.where(~held_out())), "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).drop("_toxicity")

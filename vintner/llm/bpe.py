"""Byte-level BPE encoding and decoding of whole corpora with a published vocabulary file.

Texts are cut into words by the tokenizer's pattern; each task encodes every
distinct word once.  The symbols of all new words lie in one flat array, and each
round finds the lowest-ranked pair of every word by binary search over the sorted
pair keys and merges it everywhere in that word, until no pair is left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vintner.llm.textbytes import text_slices

#: Splits text into contractions, words, numbers, other signs and blanks, each with at most one leading space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
UNMERGED = np.iinfo(np.int32).max
CACHED_WORDS = 400_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Merge tables of a tokenizer file, in the form that merge rounds need; small enough to send to every task."""

    first_ids: np.ndarray  # the id of each single byte
    pair_keys: np.ndarray  # left id * size + right id, sorted
    ranks: np.ndarray
    merged: np.ndarray
    size: int
    specials: dict[str, int]
    token_bytes: np.ndarray
    token_ends: np.ndarray

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` one after another, and the end of each word in them."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(r) for r in raw], np.int64)
        symbols = self.first_ids[np.frombuffer(b"".join(raw), np.uint8)].astype(np.int64)
        word = np.repeat(np.arange(len(raw)), sizes)
        done_symbols, done_words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            ranks = np.full(len(symbols), UNMERGED, np.int64)
            keys = symbols[:-1] * self.size + symbols[1:]
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            known = (self.pair_keys[found] == keys) & (word[1:] == word[:-1])
            ranks[:-1][known] = self.ranks[found[known]]
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            over = lowest == UNMERGED
            hit = (ranks == lowest) & ~over
            # In a run such as "aaaa" the pairs overlap: from the left, every other one merges.
            at = np.flatnonzero(hit)
            run = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(at) != 1)), np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[found[at]]
            keep = ~over
            keep[at + 1] = False
            done_symbols.append(symbols[over]), done_words.append(word[over])
            symbols, word = symbols[keep], word[keep]
        order = np.argsort(done := np.concatenate(done_words), kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), np.cumsum(np.bincount(done, minlength=len(raw)))


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE tokenizer file in JSON form; other kinds of tokenizer are refused."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids, letters = spec["model"]["vocab"], _byte_letters()
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    size = max([*ids.values(), *specials.values()]) + 1
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    tokens = [b""] * size
    for token, i in ids.items():
        tokens[i] = bytes(letters[c] for c in token)
    for token, i in specials.items():
        tokens[i] = token.encode()
    first = np.zeros(256, np.int32)
    for letter, byte in letters.items():
        first[byte] = ids[letter]
    return Vocabulary(
        first,
        keys[order],
        order.astype(np.int64),
        np.array([ids[a + b] for a, b in pairs], np.int64)[order],
        size,
        specials,
        np.frombuffer(b"".join(tokens), np.uint8),
        np.cumsum([len(t) for t in tokens]),
    )


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every pair, one after another."""
    upto = np.cumsum(sizes)
    return values[np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)]


def encode(docs: DataFrame, vocabulary: Vocabulary, name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole ``text`` in the column ``name``.

    Special tokens written out in a text get their own id.  A null or empty text
    has no tokens.  An input column called ``name`` is replaced; others pass through.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.drop(name)
    text = [c.lower() for c in kept.columns].index("text")
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        pattern = regex.compile(WORD_PATTERN)
        special = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(table.specials, key=len, reverse=True)) + ")") if table.specials else None
        number: dict[str, int] = {}
        ids, ends = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            for start, stop in text_slices(batch.column(text)):
                part = batch.slice(start, stop - start)
                if not number or len(number) > CACHED_WORDS:  # words seen before are not encoded again
                    number = {s: i for i, s in enumerate(table.specials)}
                    ids, ends = np.array(list(table.specials.values()), np.int32), np.arange(1, len(table.specials) + 1)
                words, counts = [], []
                for value in part.column(text).to_pylist():
                    before = len(words)
                    if special is None or not special.search(value or ""):
                        words += pattern.findall(value or "")
                    else:
                        for piece in special.split(value):
                            words += [piece] if piece in table.specials else pattern.findall(piece)
                    counts.append(len(words) - before)
                new = [w for w in dict.fromkeys(words) if w not in number]
                if new:
                    number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
                    more, stops = table.encode_words(new)
                    ends = np.concatenate((ends, stops + len(ids)))
                    ids = np.concatenate((ids, more))
                at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                starts = np.where(at > 0, ends[at - 1], 0) if len(ends) else at
                sizes = (ends[at] if len(ends) else at) - starts
                upto = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
                found = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(_gather(ids, starts, sizes), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, found], schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the token ids in ``ids`` as the column ``name``, special tokens written out.

    Null and empty lists give an empty text; bytes that form no character become U+FFFD.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = encoded.drop(name)
    at = kept.columns.index(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = sent.value.token_ends
        starts = np.concatenate(([0], ends[:-1]))
        for batch in batches:
            texts = []
            for row in batch.column(at):
                tokens = row.values.to_numpy() if row.is_valid and len(row.values) else np.zeros(0, np.int32)
                texts.append(_gather(sent.value.token_bytes, starts[tokens], (ends - starts)[tokens]).tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(run, schema)

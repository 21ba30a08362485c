"""Word sequences that stand together far more often than their parts do.

Counting every phrase of up to four words by a grouped aggregate would shuffle a row
per phrase and position.  Here every word position is one suffix: the word and the
three after it.  A first pass counts words, and how many suffixes start with the word
pairs of each hash bucket.  From these sizes follows where suffixes go, so that all
tasks get about equally many, a very common pair being dealt out by its third word.
There a three-way multikey quicksort of the suffixes (Bentley and Sedgewick, 1997)
splits them word by word: the items equal to the pivot are the occurrences of one
phrase, and parts smaller than the least count are given up at once.

Suffixes end before the first word too rare for any phrase, and equal ones of a task
travel once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.llm.textbytes import SPACED, mix, row_numbers, split_words, text_bytes, text_slices
from vintner.session import shared_dir

DEPTH = 4
BUCKETS = 1 << 12
#: Suffixes that one task sorts at a time.
TASK_SUFFIXES = 1 << 19
#: Bytes that end a piece of text: . , ; : ! ? and line feed to carriage return.
ENDS = np.zeros(256, dtype=bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = SPACED & ~ENDS
#: Words that may stand in phrases are numbered as long as the list takes up to 128 MB.
MOST_WORDS = 1 << 24
MOST_TASKS = 20_000


class Suffixes:
    """The words of a slice of rows; hashes differ by language, so that equal phrases are of one language."""

    def __init__(self, langs: np.ndarray, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        self.words = split_words(self.data, offsets, INSIDE)
        self.row = row_numbers(self.words.first)
        self.hashes = np.maximum(mix(self.words.hashes + langs[self.row]), 1)
        piece = np.cumsum(ENDS[self.data])[self.words.starts] if len(self.row) else self.row
        self.place = piece + self.row  # grows with every new piece and row

    def starts(self) -> np.ndarray:
        """Positions whose next word is in the same piece of text."""
        return np.flatnonzero(self.place[1:] == self.place[:-1])

    def buckets(self, at: np.ndarray) -> np.ndarray:
        return (mix(self.hashes[at] * np.uint64(3) + self.hashes[at + 1]) % np.uint64(BUCKETS)).astype(np.int64)

    def table(self, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The codes of up to four words from each position on, then 0: past the end of a piece and from the first 0 on."""
        out = np.zeros((len(at), DEPTH), codes.dtype)
        on = np.ones(len(at), bool)
        for k in range(DEPTH):
            here = np.minimum(at + k, len(codes) - 1)
            on = on & (at + k < len(codes)) & (self.place[here] == self.place[at])
            out[:, k] = np.where(on, codes[here], 0)
            on = out[:, k] > 0
        return out


def vocabulary_of(words: DataFrame) -> np.ndarray | None:
    """The sorted hashes in ``code``, 8 bytes each; None if they are too many to send to every task."""
    if words.count() > MOST_WORDS:
        return None
    return np.sort(words.select("code").toArrow().column(0).to_numpy().view(np.uint64))


def encode(vocabulary: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Places in the vocabulary from 1 on, 0 for other words; without a vocabulary the hashes themselves."""
    if vocabulary is None:
        return hashes
    if not len(vocabulary):
        return np.zeros(len(hashes), np.uint32)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, Suffixes]]:
    """Columns lang, lang_hash, text in slices of bounded size."""
    for start, stop in text_slices(batch.column(2)):
        part = batch.slice(start, stop - start)
        yield part.column(0), (found := part.column(1).to_numpy(zero_copy_only=False).view(np.uint64)), Suffixes(found, part.column(2))


def _word_texts(s: Suffixes, at: np.ndarray) -> pa.Array:
    """The lower-cased words at these positions."""
    sizes = s.words.ends[at] - s.words.starts[at]
    upto = np.concatenate(([0], np.cumsum(sizes)))
    letters = s.data[np.arange(upto[-1]) + np.repeat(s.words.starts[at] - upto[:-1], sizes)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def census(docs: DataFrame, least: int) -> DataFrame:
    """Counts that the rest builds on, as rows (``lang``, ``code``, ``word``, ``n``).

    A word found ``least`` times or more has all fields, a language's total has no
    word, and the number of suffixes in a bucket has no language.
    """
    schema = "lang string, code long, word string, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for langs, _, s in _slices(batch):
                codes, first, n = np.unique(s.hashes, return_index=True, return_counts=True)
                named = langs.take(pa.array(s.row[first])).cast(pa.string())
                yield pa.RecordBatch.from_arrays([named, pa.array(codes.view(np.int64)), _word_texts(s, first), pa.array(n, pa.int64())], ["lang", "code", "word", "n"])
                sizes += np.bincount(s.buckets(s.starts()), minlength=BUCKETS)
        none = pa.nulls(BUCKETS, pa.string())
        yield pa.RecordBatch.from_arrays([none, pa.array(np.arange(BUCKETS)), none, pa.array(sizes)], ["lang", "code", "word", "n"])

    counted = docs.mapInArrow(count, schema).groupBy("lang", "code", "word").agg(F.sum("n").alias("n")).checkpoint()
    totals = counted.where("word is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    totals = totals.select("lang", F.lit(None).cast("long").alias("code"), F.lit(None).cast("string").alias("word"), "n")
    return counted.where((F.col("n") >= least) | F.col("word").isNull()).unionByName(totals)


class Routes:
    """Which task sorts a suffix: small buckets share one, large ones are dealt over several by the third word."""

    def __init__(self, sizes: np.ndarray, room: int = TASK_SUFFIXES):
        self.parts = np.maximum(-(-sizes // room), 1)
        split = self.parts > 1
        shared = np.cumsum(np.where(split, 0, sizes)) // room
        alone = np.cumsum(np.where(split, self.parts, 0)) - np.where(split, self.parts, 0)
        #: Tasks from here on see only some occurrences of their pairs.
        self.whole = int(shared[-1]) + 1
        self.first = np.where(split, self.whole + alone, shared)
        self.count = self.whole + int(self.parts[split].sum())

    def of(self, bucket: np.ndarray, third: np.ndarray) -> np.ndarray:
        return self.first[bucket] + (mix(third.astype(np.uint64)) % self.parts[bucket].astype(np.uint64)).astype(np.int64)


def distinct(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index for each distinct row, and how often it stands there."""
    order = np.lexsort(cells.T)
    rows = cells[order]
    starts = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1))))
    return order[starts], np.diff(np.append(starts, len(rows)))


def frequent_prefixes(codes: np.ndarray, counts: np.ndarray, least: int, all_pairs: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey quicksort of all parts at once: yields a depth, one suffix for each phrase of so many words, and its count.

    ``codes`` has one column per depth; 0 ends a suffix.  Parts of fewer than ``least`` suffixes are given up, or,
    with ``all_pairs``, only after their phrases of two words are counted.
    """
    item = np.arange(len(codes))
    part, depth = np.zeros(len(codes), np.int64), np.zeros(1, np.int64)
    while len(item):
        edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sizes = np.diff(np.append(edges, len(part)))
        pivot = codes[item[edges + sizes // 2], depth]
        here = np.repeat(np.arange(len(edges)), sizes)
        key, middle = codes[item, depth[here]], pivot[here]
        side = here * 3 + (key >= middle) + (key > middle)
        order = np.argsort(side, kind="stable")
        item, side = item[order], side[order]
        edges = np.flatnonzero(np.concatenate(([True], side[1:] != side[:-1])))
        totals = np.add.reduceat(counts[item], edges)
        kind, came = side[edges] % 3, side[edges] // 3
        equal = kind == 1
        reached = depth[came] + equal
        ended = equal & (pivot[came] == 0)
        for d in range(2, DEPTH + 1):
            done = np.flatnonzero(equal & ~ended & (reached == d) & ((totals >= least) | (all_pairs & (d == 2))))
            if len(done):
                yield d, item[edges[done]], totals[done]
        on = ~ended & (reached < DEPTH) & ((totals >= least) | (all_pairs & (reached < 2)))
        sizes = np.diff(np.append(edges, len(item)))
        stay = np.repeat(on, sizes)
        item, part = item[stay], np.repeat(np.arange(on.sum()), sizes[on])
        depth = reached[on]


def phrase_counts(docs: DataFrame, routes: Routes, least: int, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Every phrase of two to four words found ``least`` times or more: ``words`` (their hashes) and ``n``.

    A suffix travels as two numbers if there is a vocabulary, otherwise as four.
    """
    plan = docs.sparkSession.sparkContext.broadcast((routes, vocabulary))
    names = [f"c{i}" for i in range(DEPTH if vocabulary is None else DEPTH // 2)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            cells, route = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            at, counts = distinct(cells)
            columns = [route[at], counts, *cells[at].view(np.int64).T]
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x), pa.int64()) for x in columns], ["route", "n", *names])

        for batch in batches:
            for _, _, s in _slices(batch):
                at = s.starts()
                codes = encode(plan.value[1], s.hashes)
                at = at[(codes[at] > 0) & (codes[at + 1] > 0)]
                suffixes = s.table(at, codes)
                held.append((suffixes.view(np.uint64), plan.value[0].of(s.buckets(at), suffixes[:, 2])))
                if sum(len(route) for _, route in held) >= TASK_SUFFIXES:
                    yield flush()
        if held and sum(len(route) for _, route in held):
            yield flush()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routes, vocabulary = plan.value

        def flush(route: int, parts: list) -> pa.RecordBatch:
            cells, counts = np.concatenate([p[:, 1:] for p in parts]), np.concatenate([p[:, 0] for p in parts])
            codes = cells.view(np.uint64 if vocabulary is None else np.uint32)
            phrases, totals = [], []
            for d, items, n in frequent_prefixes(codes, counts, least, all_pairs=route >= routes.whole):
                found = codes[items, :d]
                phrases += (found if vocabulary is None else vocabulary[found - 1]).view(np.int64).tolist()
                totals += n.tolist()
            return pa.RecordBatch.from_arrays([pa.array(phrases, pa.list_(pa.int64())), pa.array(totals, pa.int64())], ["words", "n"])

        held: list[np.ndarray] = []
        current = -1
        for batch in batches:
            table = np.column_stack([c.to_numpy() for c in batch.columns])
            for part in np.split(table, np.flatnonzero(np.diff(table[:, 0])) + 1):
                if held and part[0, 0] != current:
                    yield flush(current, held)
                    held = []
                current = part[0, 0]
                held.append(part[:, 1:])
        if held:
            yield flush(current, held)

    sent = docs.mapInArrow(send, f"route long, n long, {', '.join(f'{c} long' for c in names)}")
    dealt = sent.repartition(min(routes.count, MOST_TASKS), "route").sortWithinPartitions("route")
    found = dealt.mapInArrow(sort, "words array<long>, n long")
    return found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scores(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the counts ``l`` and ``r`` around its weakest cut, and the cut's score."""
    longer = phrases.where(F.size("words") > 1)
    cuts = longer.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("words").alias(side), F.col("n").alias(name)), side)
    score = F.expr("cast(2000000 * cast(a as decimal(28, 0)) div (l + r) as long)")
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("words", "a", "cut.l", "cut.r", "cut.score")


def _contained(phrases: DataFrame, share_pct: int) -> DataFrame:
    """Phrases of which a longer one makes up ``share_pct`` of all occurrences or more."""
    size = F.size("words")
    longer = phrases.where(size > 2).withColumn("k", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = longer.withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)))
    most = inner.groupBy(F.slice("words", F.col("at"), F.col("k")).alias("words")).agg(F.max("n").alias("most"))
    return phrases.join(most, "words").where(100 * F.col("most") >= share_pct * F.col("n")).select("words")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, share_pct: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words in every language, strongest bond first.

    Texts are split at ``. , ; : ! ?`` and line ends, and words at blanks, with A-Z
    lower-cased.  A phrase found ``a`` times scores 2,000,000 * a / (l + r), rounded
    down, where l and r count its two parts at the cut that scores least.  Phrases that
    mostly stand inside a longer one (``share_pct`` of their occurrences) are left out.
    Ties go to the more frequent phrase, then by its text.  ``n`` counts the language's
    words.  A null ``lang`` reads as ``und``, a null text as empty; repeated rows count
    again, other columns are ignored, and an empty table gives an empty result.
    """
    lang = F.coalesce("lang", F.lit("und"))
    shared_dir(documents.sparkSession)
    docs = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    known = census(docs, least)
    sizes = np.zeros(BUCKETS, np.int64)
    for r in known.where("lang is null").collect():  # one row per bucket
        sizes[r.code] = r.n
    words = known.where("word is not null and lang is not null")
    pairs = phrase_counts(docs, Routes(sizes), least, vocabulary_of(words))
    phrases = words.select(F.array("code").alias("words"), "n").unionByName(pairs).checkpoint()
    chosen = _scores(phrases).join(_contained(phrases, share_pct), "words", "left_anti")
    spelled = chosen.select("words", F.posexplode("words").alias("at", "code")).join(words.select("code", "lang", "word"), "code")
    spelled = spelled.groupBy("words").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = chosen.join(spelled, "words").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = known.where("word is null and lang is not null").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

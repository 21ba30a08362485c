"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Keys and passwords made by a generator use every symbol of their encoding
equally often and in no order, which names, paths and numbers do not.  Each long
token with letters and digits is tested for both, and a false-discovery control
per token length decides which tokens are shown not to be random.  What is left
is reported beside the known forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.session import shared_dir

#: Kind, pattern and least length of the part that counts (the group if there is one), in reporting order.
KNOWN_FORMS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    # Runs are taken whole, so asking for the least length in the pattern finds the same ones.
    ("access", r"AKIA[A-Z0-9]{16,}", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
]
#: Runs are taken whole and looked into afterwards, so that a long run is read a fixed number of times.
TOKEN = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
#: Matches whose positions are added up at once.
BLOCK = 256
DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
#: Symbols of each encoding in their order. A token belongs to the first one that has all its symbols, so smaller ones come first.
ALPHABETS = {
    "hex": DIGITS + "abcdef",
    "upper hex": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "lower base32": LOWER + "234567",
    "upper": DIGITS + UPPER,
    "lower": DIGITS + LOWER,
    "mixed": DIGITS + UPPER + LOWER + "+/",
}
BINS = 8


def match_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Array of (``start``, ``end``) of the leftmost non-overlapping matches whose ``group`` has ``least`` characters, in code points.

    The pieces between matches and the matches themselves add up to the text, so
    their lengths give the positions.
    """
    pieces = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    spans = "array<struct<start:int,end:int>>"
    empty = F.array().cast(spans)
    steps = F.arrays_zip(F.slice(pieces, 1, F.size(whole)).alias("before"), whole.alias("whole"), part.alias("part"))

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["before"])
        end = start + F.length(m["whole"])
        found = F.when(F.length(m["part"]) >= least, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(empty)
        return F.struct(end.alias("at"), F.concat(done["spans"], found).alias("spans"))

    def block(matches: Column, done: Column, first: Column) -> Column:
        """The spans so far and those of the next matches; adding to a short list first keeps texts with many matches cheap."""
        more = F.aggregate(F.slice(matches, first, BLOCK), F.struct(done["at"].alias("at"), empty.alias("spans")), step)
        return F.element_at(F.transform(F.array(more), lambda m: F.struct(m["at"].alias("at"), F.concat(done["spans"], m["spans"]).alias("spans"))), 1)

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    spans_of = F.transform(
        F.array(steps), lambda m: F.aggregate(F.sequence(F.lit(1), F.size(m), F.lit(BLOCK)), start, lambda done, first: block(m, done, first), lambda done: done["spans"])
    )
    # Most texts hold no match; for them one search is all that runs.
    return F.when(text.rlike(pattern), F.element_at(spans_of, 1)).otherwise(empty)


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, by the logistic approximation (within 0.0002), never 0."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` (``token``) with its ``encoding``, ``length`` and ``p``: how likely a random token looks as orderly as this one.

    Chi-squared of symbol frequencies in eight bins, Wald-Wolfowitz runs around the
    middle of the alphabet and lag-one serial correlation, joined by Fisher's method.
    """
    bare = F.regexp_replace(F.translate("token", "-_", "+/"), "=+$", "")
    encoding = F.coalesce(*[F.when(bare.rlike(f"^[{symbols}]+$"), name) for name, symbols in ALPHABETS.items()])
    alphabet = F.element_at(F.create_map(*[F.lit(x) for kv in ALPHABETS.items() for x in kv]), F.col("encoding"))
    coded = (
        tokens.withColumn("encoding", encoding)
        .withColumn("_k", F.length(alphabet).cast("double"))
        .withColumn("_a", alphabet)
        # The alphabet passes through an array, so that it is looked up once per token and not once per character.
        .withColumn("_x", F.element_at(F.transform(F.array("_a"), lambda a: F.transform(F.split(bare, ""), lambda c: (F.instr(a, c) - 1).cast("double"))), 1))
        .withColumn("length", F.size("_x"))
        .withColumn("_n", F.size("_x").cast("double"))
    )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)

    def next_to(f) -> Column:
        """``f`` of every two neighbours."""
        return F.zip_with(F.slice("_x", 1, F.size("_x") - 1), F.slice("_x", 2, F.size("_x") - 1), f)

    half, mean = F.col("_k") / 2, (F.col("_k") - 1) / 2

    def square(b: Column) -> Column:
        """The squared count of a bin's symbols over the bin's share of the alphabet, which 8 need not divide."""
        held = F.size(F.filter("_x", lambda x: F.floor(x * BINS / F.col("_k")) == b)).cast("double")
        return held * held * F.col("_k") / (F.ceil((b + 1) * F.col("_k") / BINS) - F.ceil(b * F.col("_k") / BINS))

    squares = total(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), square))
    high = F.size(F.filter("_x", lambda x: x >= half)).cast("double")
    runs = 1 + total(next_to(lambda a, b: F.when((a >= half) != (b >= half), 1.0).otherwise(0.0)))
    together = total(next_to(lambda a, b: (a - mean) * (b - mean)))
    spread = total(F.transform("_x", lambda x: (x - mean) * (x - mean)))
    coded = coded.withColumns({"_chi": squares / F.col("_n") - F.col("_n"), "_high": high, "_runs": runs, "_serial": together / F.greatest(spread, F.lit(1e-9))})
    df = BINS - 1
    uneven = (F.cbrt(F.greatest("_chi", F.lit(0.0)) / df) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5
    pairs = 2 * F.col("_high") * (F.col("_n") - F.col("_high"))
    expected = pairs / F.col("_n") + 1
    deviation = F.sqrt(F.greatest(pairs * (pairs - F.col("_n")) / (F.col("_n") * F.col("_n") * (F.col("_n") - 1)), F.lit(0.01)))
    order = F.abs(F.col("_runs") - expected) / deviation
    serial = F.abs(F.col("_serial")) * F.sqrt("_n")
    y = -(F.log(_tail(uneven)) + F.log(F.least(F.lit(1.0), 2 * _tail(order))) + F.log(F.least(F.lit(1.0), 2 * _tail(serial))))
    return coded.withColumn("_y", y).select(*tokens.columns, "encoding", "length", (F.exp(-F.col("_y")) * (1 + F.col("_y") + F.col("_y") * F.col("_y") / 2)).alias("p"))


def random_tokens(tested: DataFrame, rate: float = 0.1) -> DataFrame:
    """Rows of ``tested`` that the tests do not show to be orderly.

    Benjamini-Hochberg over all tokens of a length class (doublings from 20 on) and
    encoding: at most ``rate`` of the tokens set aside are expected to be random.
    Ranks come from counts per step of a twentieth of log10(p), so no class is sorted as a whole.
    """
    classed = tested.withColumn("_class", F.floor(F.log2(F.col("length") / 20))).withColumn("_step", F.floor(-F.log10("p") * 20).cast("int"))
    counts = classed.groupBy("encoding", "_class", "_step").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("encoding", "_class")
    upto = group.orderBy(F.col("_step").desc())
    ranked = counts.withColumn("_rank", F.sum("_n").over(upto)).withColumn("_all", F.sum("_n").over(group))
    limit = F.pow(F.lit(10.0), -F.col("_step") / 20)
    dismissed = ranked.where(limit <= rate * F.col("_rank") / F.col("_all")).groupBy("encoding", "_class").agg(F.min("_step").alias("_from"))
    return classed.join(F.broadcast(dismissed), ["encoding", "_class"], "left").where("_from is null or _step < _from").drop("_class", "_step", "_from")


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind."""
    names = F.array(*[F.lit(k) for k, *_ in KNOWN_FORMS], F.lit("random"))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of known forms ``n_assign``, ``n_access`` and
    ``n_hex``, ``known`` (their spans as ``kind:start:end``, comma-joined) and ``spans``
    (those and the random tokens outside them).  Positions count code points and ends
    are exclusive.  A null or empty text has none; repeated rows each get theirs.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("_text"))
    found = {k: match_spans(F.col("text"), pattern, int("(" in pattern and kind == "assign"), least) for k, (kind, pattern, least) in enumerate(KNOWN_FORMS)}
    spans = F.concat(*[_of_kind(s, k) for k, s in found.items()])
    runs = F.transform(
        match_spans(F.col("text"), TOKEN, 0, 20),
        lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.substring("text", x["start"] + 1, x["end"] - x["start"]).alias("token")),
    )
    # Positions are all that is kept of a text, and they are stored once for both uses below.
    located = keyed.select(
        "doc_id", "_text", spans.alias("base"),
        F.filter(runs, lambda x: x["token"].rlike("[0-9]") & x["token"].rlike("[A-Za-z]")).alias("tokens"),
    ).checkpoint()
    tokens = located.where("size(tokens) > 0").select("doc_id", "_text", "base", F.explode("tokens").alias("t")).where(
        ~F.exists("base", lambda b: (b["start"] < F.col("t.end")) & (F.col("t.start") < b["end"]))
    )
    tested = randomness(tokens.select("doc_id", "_text", "t.start", "t.end", "t.token").distinct()).drop("token").checkpoint()
    more = random_tokens(tested).groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_of")).agg(
        F.collect_list(F.struct("start", F.lit(len(KNOWN_FORMS)).alias("kind"), "end")).alias("more")
    )
    joined = located.join(more, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("_text").eqNullSafe(F.col("_of")), "left")
    counts = [
        F.size(F.array_remove(F.transform("base", lambda b: b["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{kind}")
        for k, (kind, *_) in enumerate(KNOWN_FORMS)
    ]
    everything = F.concat("base", F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>")))
    return joined.select("doc_id", *counts, _listed(F.col("base")).alias("known"), _listed(everything).alias("spans"))

"""Comparing versions of a text through invertible Bloom lookup tables of their paragraphs.

A text's paragraphs (cut at line ends and sentence ends, long ones also after
words that their hash picks) are hashed into cells
that hold a count, an xor of digests and an xor of check values.  Subtracting the
tables of two versions cancels what they share; a cell with a single digest left
gives it away, and taking it out of its other cells frees the next ones, until
the whole difference is known.  A table that was too full does not empty; such
pairs are tried again with twice the cells and other hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.session import shared_dir

#: Rounds of peeling in one plan, and plans before a table counts as too full; what is left is stored in between.
ROUNDS, PLANS = 3, 4
#: Cells of the short table that is a text's printed fingerprint.
PRINTED = 12
#: Tries before a pair's digests are compared directly.
TRIES = 6
PARTITION_BYTES = 16 << 20
DIGESTS_PER_TASK = 400_000

#: Paragraphs of more characters are cut further.
LONG = 100
#: A word with the blanks after it; in longer runs, as in scripts without blanks, each character is one.
WORD = r"\S{1,32}+(?:\s+|$)|\S|\s+"

#: Rows with these numbers count recovered digests instead of holding a cell.
MINE, THEIRS = -1, -2

PURE = "at >= 0 and abs(n) = 1 and hash(digest, 77) = proof"
#: A cell, and what a pure one takes out of all cells of its digest. ``source`` tells takings apart that say the same.
TAKEN = f"""
if({PURE}, array(
    struct(at, n, digest, proof, 0 as source),
    struct(pmod(hash(digest, seed), width) as at, -n as n, digest, proof, digest as source),
    struct(width + pmod(hash(digest, seed + 1), width) as at, -n as n, digest, proof, digest as source),
    struct(2 * width + pmod(hash(digest, seed + 2), width) as at, -n as n, digest, proof, digest as source),
    struct(if(n = 1, {MINE}, {THEIRS}) as at, 1 as n, 0 as digest, 0 as proof, digest as source)),
  array(struct(at, n, digest, proof, 0 as source)))
"""


def _pieces(paragraph: Column) -> Column:
    """A paragraph without line feeds, cut after about every eighth word if it is long; an edit moves no cut elsewhere."""
    cut = F.transform(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), lambda w: F.when(F.pmod(F.hash(F.trim(w)), F.lit(8)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.when(F.length(paragraph) > LONG, F.split(F.array_join(cut, ""), "\n")).otherwise(F.array(paragraph))


def paragraph_digests(text: Column) -> Column:
    """The distinct 32-bit digests of a text's paragraphs and of the pieces of long ones; blank ones don't count."""
    pieces = F.flatten(F.transform(F.split(text, r"\n|(?<=[.!?]) |(?<=[。！？])"), _pieces))
    return F.array_distinct(F.transform(F.filter(pieces, lambda p: F.trim(p) != ""), lambda p: F.hash(p)))


def printed(digests: Column) -> Column:
    """The digests in a table of a few cells, written as ``count:xor`` in hex; equal texts print alike."""

    def cell(i: Column) -> Column:
        held = F.filter(digests, lambda d: F.pmod(d, F.lit(PRINTED)) == i)
        return F.concat(F.hex(F.size(held)), F.lit(":"), F.hex(F.aggregate(held, F.lit(0), lambda a, d: a.bitwiseXOR(d)).cast("long").bitwiseAND(0xFFFFFFFF)))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PRINTED - 1)), cell), "-")


def _signed(n: int):
    return lambda d: F.struct(d.alias("digest"), F.lit(n).alias("n"))


def _summed(cells: DataFrame, table: list[str]) -> DataFrame:
    """One row per cell that isn't empty."""
    sums = [F.sum("n").cast("int").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("proof").alias("proof")]
    return cells.groupBy(*table, "at").agg(*sums).where("n != 0 or digest != 0 or proof != 0")


def differences(pairs: DataFrame) -> DataFrame:
    """How many paragraphs only one side of each pair has: ``pair``, ``only_mine``, ``only_theirs``.

    ``pairs`` holds a unique ``pair`` and the distinct digests ``mine`` and ``theirs``.
    Pairs without any difference may be missing from the result.
    """
    shared_dir(pairs.sparkSession)
    solved, left = None, pairs.select("pair", "mine", "theirs").where("mine != theirs")
    held = left.agg(F.sum(F.size("mine") + F.size("theirs"))).first()[0] or 0
    parts = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), held // DIGESTS_PER_TASK + 1)
    for attempt in range(TRIES):
        # Rows of one pair stay in one task from here on: every grouping below is within a pair.
        width = F.ceil((F.size("mine") + F.size("theirs")) * 0.6 * 2**attempt).cast("int") + 2
        signed = F.concat(F.transform("mine", _signed(1)), F.transform("theirs", _signed(-1)))
        cells = (
            left.repartition(parts, "pair")
            .select("pair", width.alias("width"), F.lit(3 * attempt + 1).alias("seed"), F.explode(signed).alias("k"))
            .select("pair", "width", "seed", "k.*", F.expr("hash(k.digest, 77)").alias("proof"))
            .withColumn("at", F.explode(F.array(*[F.expr(f"{i} * width + pmod(hash(digest, seed + {i}), width)") for i in range(3)])))
        )
        table = ["pair", "width", "seed"]
        cells = _summed(cells, table)
        for _ in range(PLANS):
            for _ in range(ROUNDS):
                taken = cells.select(*table, F.explode(F.expr(TAKEN)).alias("c")).select(*table, "c.*")
                # A digest alone in two cells is still taken out once.
                cells = _summed(taken.groupBy(*table, "at", "source").agg(*[F.max(c).alias(c) for c in ("n", "digest", "proof")]), table)
            cells = cells.checkpoint()
            if cells.where(PURE).isEmpty():
                break
            cells = cells.repartition(parts, "pair")
        peeled = (
            cells.groupBy("pair")
            .agg(
                F.sum(F.when(F.col("at") == MINE, F.col("n")).otherwise(0)).alias("only_mine"),
                F.sum(F.when(F.col("at") == THEIRS, F.col("n")).otherwise(0)).alias("only_theirs"),
                F.count_if(F.col("at") >= 0).alias("stuck"),
            )
            .checkpoint()
        )
        done = peeled.where("stuck = 0").select("pair", "only_mine", "only_theirs")
        solved = done if solved is None else solved.union(done)
        left = left.join(peeled.where("stuck > 0").select("pair"), "pair", "left_semi").checkpoint()
        if left.isEmpty():
            return solved
    direct = left.select("pair", F.size(F.array_except("mine", "theirs")).cast("long"), F.size(F.array_except("theirs", "mine")).cast("long"))
    return solved.union(direct)


def with_successor(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its ``digests`` and ``next_text`` and ``next_digests`` of the row after it by ``doc_id``.

    The last row's successor is the first.  Ids are cut into even ranges, one per
    task, and the first row of each range is also sent to the range before it, so
    texts move once.  Rows without an id come last; equal ids are ordered by text.
    """
    spark = docs.sparkSession
    span = docs.agg(F.min("doc_id"), F.max("doc_id"), F.sum(F.octet_length("text"))).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (span[2] or 0) // PARTITION_BYTES + 1)
    low, width = span[0] or 0, ((span[1] or 0) - (span[0] or 0)) // parts + 1
    ranged = docs.withColumn("range", F.coalesce(F.expr(f"(doc_id - {low}) div {width}"), F.lit(parts))).withColumn("order", F.xxhash64("text"))
    least = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("i"), "order")
    # One small row per range; its window runs over ranges, not documents.
    firsts = ranged.groupBy("range").agg(F.min(least).alias("first"))
    ring = Window.orderBy("range")
    firsts = firsts.withColumn("guest", F.coalesce(F.lag("range").over(ring), F.max("range").over(Window.partitionBy())))
    sent = ranged.join(F.broadcast(firsts), "range").withColumn("is_first", least == F.col("first"))
    sent = sent.withColumn(
        "to", F.explode(F.expr("if(is_first, array(struct(range as part, 0 as guest), struct(guest as part, 1 as guest)), array(struct(range as part, 0 as guest)))"))
    ).select("to.part", F.col("to.guest").alias("guest"), "order", "doc_id", "text")
    follow = Window.partitionBy("part").orderBy("guest", F.col("doc_id").asc_nulls_last(), "order")
    return (
        sent.repartition(parts, "part")
        .withColumn("digests", paragraph_digests(F.col("text")))
        .withColumns({"next_text": F.lead("text").over(follow), "next_digests": F.lead("digests").over(follow)})
        .where("guest = 0")
        .select("doc_id", "text", "digests", "next_text", "next_digests")
    )


def likeness(mine: str, theirs: str, only_mine: str, only_theirs: str) -> Column:
    """Shared paragraphs among all of two texts; two texts without any are alike."""
    both = F.col(mine) - F.col(only_mine)
    every = F.col(theirs) + F.col(only_mine)
    return F.when(every == 0, F.lit(1.0)).otherwise(both / every)


def compare_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited version and its likeness to that and to the next document.

    The edit replaces the last half of the text (rounded down) by the start of the
    next document's.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text counts as
    empty; repeated rows follow one another and each get their row.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = (
        with_successor(texts)
        .withColumn("edited", edited)
        .select(
            "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            "digests", "next_digests", paragraph_digests(F.col("edited")).alias("edited_digests"),
            F.monotonically_increasing_id().alias("row"),
        )
        .checkpoint()
    )
    both = F.array(F.struct(F.lit(0).alias("side"), F.col("edited_digests").alias("theirs")), F.struct(F.lit(1).alias("side"), F.col("next_digests").alias("theirs")))
    pairs = rows.select("row", F.col("digests").alias("mine"), F.explode(both).alias("p"))
    apart = differences(pairs.select((F.col("row") * 2 + F.col("p.side")).alias("pair"), "mine", "p.theirs"))
    apart = apart.groupBy(F.expr("pair div 2").alias("row")).agg(
        *[F.max(F.when(F.expr("pair % 2") == side, F.col(c))).alias(f"{c}_{side}") for side in (0, 1) for c in ("only_mine", "only_theirs")]
    )
    sized = rows.withColumns({"n0": F.size("digests"), "n1": F.size("edited_digests"), "n2": F.size("next_digests")})
    # Pairs without any difference left no cells at all.
    joined = sized.join(apart, "row", "left").fillna(0, ["only_mine_0", "only_theirs_0", "only_mine_1", "only_theirs_1"])
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", printed(F.col("digests")).alias("fingerprint"), printed(F.col("edited_digests")).alias("edited_fingerprint"),
        likeness("n0", "n1", "only_mine_0", "only_theirs_0").alias("near_edited"),
        likeness("n0", "n2", "only_mine_1", "only_theirs_1").alias("near_next"),
    )

"""Jaccard similarity join of documents on word n-grams, and the near-duplicate groups it implies.

The join finds every pair of different n-gram sets with a similarity of at
least ``threshold`` by prefix filtering: two sets that similar must share one
of the first few grams of each, whatever total order the grams stand in.

1. One pass counts all grams into a fixed-size table of counters, summed
   across tasks.  Ordering grams by these counts puts passages that many
   documents share last, so prefixes hold rare grams.
2. One pass turns each text into its set's id, its size, its prefix and a
   small histogram of the set.  Equal sets share an id, so copies cost one row.
3. A similar pair needs to meet only once, at the first gram both share, so a
   gram counts for a set only where its place and the sets' sizes allow that.
   Of all sets that such a gram joins, the one with the fewest rarer grams
   is the hub: the version nearest to what they have in common.  Every set is
   compared with its likeliest hub, and the links found are merged into
   components.  Groups of thousands of near copies collapse here, at a cost that
   grows with their sets and not with their pairs.
4. A gram whose sets lie in one component has nothing more to tell.  The sets of
   the others are cut into blocks of bounded size and every pair of blocks is one
   unit of work, so no task gathers a whole group.  Only pairs across components
   are looked at; length, position and histogram bounds (each never rejects a
   true match) thin them out inside numpy.
5. First every set meets only its likeliest partner in each unit, and components
   are merged again.  Then the pairs that still lie in different components are
   verified, each once, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.llm.components import connected_components
from vintner.llm.frequencies import corpus_frequencies, slots
from vintner.llm.textbytes import SPACED, mix, ngrams, split_words, text_bytes, text_slices
from vintner.plans.joins import bounded_broadcast
from vintner.session import new_work_dir, shared_dir

CELLS = 64
BLOCK = 512
PAIRS_AT_ONCE = 50_000


def _set_id(grams: np.ndarray) -> int:
    """One id for equal sets: a sum of scrambled grams, salted with their number."""
    return int(mix(mix(grams ^ np.uint64(len(grams))).sum(keepdims=True)).view(np.int64)[0])


def _sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct gram hashes of every text."""
    for start, stop in text_slices(column):
        data, offsets = text_bytes(column.slice(start, stop - start))
        grams, first = ngrams(split_words(data, offsets, SPACED), n)
        for i in range(stop - start):
            yield start + i, np.unique(grams[first[i] : first[i + 1]])


def gram_profiles(docs: DataFrame, n: int, threshold_pct: int) -> DataFrame:
    """Per document: ``doc_id``, a hash of its text, the set's size and id (null when empty), its prefix keys and its histogram."""
    weights = docs.sparkSession.sparkContext.broadcast(corpus_frequencies(docs, n, SPACED))
    schema = "doc_id long, text_hash long, n_shingles long, set_id long, prefix array<long>, histogram binary"

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = weights.value
        for batch in batches:
            sizes, ids, prefixes, histograms = [], [], [], []
            for _, grams in _sets(batch.column(1), n):
                size = len(grams)
                sizes.append(size)
                if not size:
                    ids.append(None), prefixes.append([]), histograms.append(None)
                    continue
                ids.append(_set_id(grams))
                keys = (weight[slots(grams)].astype(np.uint64) << np.uint64(55)) | (grams >> np.uint64(9))
                length = size - -(-threshold_pct * size // 100) + 1
                prefixes.append(np.sort(keys)[:length].view(np.int64))
                cells = np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=CELLS)
                histograms.append(np.minimum(cells, 255).astype(np.uint8).tobytes())  # a cut only loosens the bound
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    batch.column(2),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(histograms, pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_id", "prefix", "histogram"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(profile, schema)


def _nearest(sets: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """For each value in ``sets`` the position where ``apart`` is least."""
    order = np.lexsort((apart, sets))
    return order[np.concatenate(([True], np.diff(sets[order]) != 0))]


def _likely_pairs(units: DataFrame, threshold_pct: int, nearest: bool) -> DataFrame:
    """Pairs of sets (``a``, ``b``) within each unit that pass the length, position and histogram bounds.

    Pairs whose components (``root``) already agree are left out; ``nearest``
    keeps each set's likeliest partner only.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        seen: set[tuple[int, int]] = set()

        def bounded(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            """All pairs of whole units across components, a bounded number at a time; rows come ordered by unit and root."""
            unit, side, place, size, ids, root = (rows.column(k).to_numpy() for k in ("unit", "side", "place", "n", "set_id", "root"))
            cells = np.frombuffer(b"".join(rows.column("histogram").to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
            edges = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1], [True])))
            ends = np.repeat(edges[1:], np.diff(edges))
            kin = np.flatnonzero(np.concatenate(([True], (unit[1:] != unit[:-1]) | (root[1:] != root[:-1]), [True])))
            others = np.repeat(kin[1:], np.diff(kin))  # where the next component of the unit begins
            partners = ends - others
            upto = np.cumsum(partners)
            begin = 0
            while begin < len(unit):
                done = upto[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(upto, done + PAIRS_AT_ONCE, "right")))
                counts = partners[begin:end]
                x = np.repeat(np.arange(begin, end), counts)
                y = others[x] + np.arange(len(x)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = end
                smaller, larger = np.minimum(size[x], size[y]), np.maximum(size[x], size[y])
                # Sets this similar share at least t / (1 + t) of their joint size.
                least = -(-threshold_pct * (size[x] + size[y]) // (100 + threshold_pct))
                keep = (100 * smaller >= threshold_pct * larger) & ((side[x] != side[y]) | (side[x] == 0))
                # A pair counts where its first shared gram can be, so all it shares is at or after that gram in both sets.
                keep &= np.minimum(size[x] - place[x], size[y] - place[y]) >= least
                x, y, least = x[keep], y[keep], least[keep]
                apart = np.abs(cells[x] - cells[y]).sum(axis=1)
                keep = apart <= size[x] + size[y] - 2 * least
                x, y, apart = x[keep], y[keep], apart[keep]
                if nearest and len(x):
                    best = np.unique(np.concatenate([_nearest(x, apart), _nearest(y, apart)]))
                    x, y = x[best], y[best]
                a, b = np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y])
                new = [p for p in zip(a.tolist(), b.tolist(), strict=True) if p not in seen]
                if len(seen) > 100_000:  # only spares repeats within a task; a distinct follows
                    seen.clear()
                seen.update(new)
                if new:
                    yield pa.RecordBatch.from_arrays([pa.array(k, pa.int64()) for k in zip(*new, strict=True)], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            unit = rest.column("unit").to_numpy()
            whole = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
            if whole:
                yield from bounded(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest is not None and rest.num_rows:
            yield from bounded(rest)

    return (
        units.repartition("unit").sortWithinPartitions("unit", "root", "set_id").mapInArrow(pairs, "a long, b long").distinct()
    )


def _shared_postings(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """``set_id``, ``place`` and ``gram`` of all prefix grams that can be the first one that two similar sets share.

    All that a set shares with another stands at or after the first shared gram, so
    the gram's place bounds the size of the other set (``reach``).  Few grams pass;
    most are held by one set, or by sets of too different sizes.
    """
    postings = sets.select("set_id", "n", F.posexplode("prefix").alias("place", "gram")).repartition("gram")  # before reach adds to the rows
    reach = F.expr(f"{100 + threshold_pct} * (n - place) div {threshold_pct} - n")
    by_size = Window.partitionBy("gram").orderBy("n")
    smaller = F.max(reach).over(by_size.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("n")
    larger = F.lead("n").over(by_size) <= reach
    shared = postings.select("set_id", "place", "gram", (smaller | larger).alias("_met")).where("_met").drop("_met")
    folder = new_work_dir(sets.sparkSession, "gram-postings")
    shared.write.parquet(folder)
    return sets.sparkSession.read.schema(shared.schema).parquet(folder)


def _nearest_hubs(postings: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """One pair (``a``, ``b``) per set: itself and the likeliest of its grams' hubs, if any passes the length and histogram bounds."""
    # Fewest rarer grams first; the id settles ties alike for all grams.
    rank = F.col("place").cast("long") * (1 << 31) + F.col("set_id").bitwiseAND((1 << 31) - 1)
    hubs = postings.groupBy("gram").agg(F.min_by("set_id", rank).alias("hub"))
    met = postings.join(hubs, "gram").where("set_id != hub").select("set_id", "hub").distinct()
    both = met.join(sets.select("set_id", "n", "histogram"), "set_id").join(
        sets.select(F.col("set_id").alias("hub"), F.col("n").alias("hub_n"), F.col("histogram").alias("hub_histogram")), "hub"
    )

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, hub_n = (batch.column(k).to_numpy() for k in ("n", "hub_n"))
            mine, theirs = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16) for k in ("histogram", "hub_histogram")
            )
            apart = np.abs(mine - theirs).sum(axis=1)
            least = -(-threshold_pct * (n + hub_n) // (100 + threshold_pct))
            keep = (100 * np.minimum(n, hub_n) >= threshold_pct * np.maximum(n, hub_n)) & (apart <= n + hub_n - 2 * least)
            columns = [batch.column("set_id"), batch.column("hub"), pa.array(apart, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "hub", "apart"]).filter(pa.array(keep))

    likely = both.select("set_id", "hub", "n", "hub_n", "histogram", "hub_histogram").mapInArrow(bounded, "set_id long, hub long, apart long")
    chosen = likely.groupBy("set_id").agg(F.min_by("hub", "apart").alias("hub"))
    return chosen.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()


def _block_units(postings: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets of every gram that several components share, in pairs of blocks (``unit``), with all that the bounds need."""
    placed = postings.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    shared = placed.groupBy("gram").agg(F.count(F.lit(1)).alias("n_sets"), F.min("root").alias("_low"), F.max("root").alias("_high"))
    shared = shared.where("_low != _high").select("gram", F.ceil(F.col("n_sets") / BLOCK).cast("int").alias("blocks"))
    members = (
        placed.join(shared, "gram")
        .withColumn("mine", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "set_id",
            "root",
            F.xxhash64("gram", F.least("mine", "other"), F.greatest("mine", "other")).alias("unit"),
            # 0: a block against itself; 1 and 2: the sides of a pair of blocks.
            F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("side"),
            F.col("place").cast("long").alias("place"),
        )
    )
    return members.join(sets.select("set_id", "n", "histogram"), "set_id")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n: int, threshold_pct: int, folder: str, first: bool) -> DataFrame:
    """Those of ``pairs`` whose whole gram sets are similar.

    ``folder`` keeps the gram sets between calls, so each is made once; the ``first`` call finds it empty.
    """
    spark, schema = docs.sparkSession, "set_id long, grams array<long>"
    asked = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().checkpoint()
    missing = asked if first else asked.join(spark.read.schema(schema).parquet(folder).select("set_id"), "set_id", "left_anti")
    named = missing.join(sets.select("set_id", F.col("doc_id").alias("holder")), "set_id").checkpoint()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                # Rows can share a doc_id but not a text, so only the set that was asked for counts.
                asked = part.column(0).to_pylist()
                found = {s: g.view(np.int64) for s, (_, g) in zip(asked, _sets(part.column(1), n), strict=True) if _set_id(g) == s}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["set_id", "grams"]
                )

    if first or not named.isEmpty():
        holders = docs.join(bounded_broadcast(named), F.col("doc_id").eqNullSafe(F.col("holder")))
        holders.select("set_id", "text").mapInArrow(grams, schema).write.mode("append").parquet(folder)
    stored = spark.read.schema(schema).parquet(folder).join(bounded_broadcast(asked), "set_id", "left_semi")
    left = stored.select(F.col("set_id").alias("a"), F.col("grams").alias("ga"))
    right = stored.select(F.col("set_id").alias("b"), F.col("grams").alias("gb"))
    shared = F.size(F.array_intersect("ga", "gb"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * shared >= threshold_pct * (F.size("ga") + F.size("gb") - shared))
        .select("a", "b")
        .checkpoint()
    )


def similar_sets(docs: DataFrame, profiles: DataFrame, n: int, threshold_pct: int) -> DataFrame:
    """``set_id`` and ``root`` (an id shared by all sets reachable through links) of every linked set."""
    spark = docs.sparkSession
    filled = profiles.where("set_id is not null")
    # Copies of a set are left out by their ids alone, so the wide rows need no shuffle of their own.
    copied = filled.groupBy("set_id").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    copied = copied.select(F.col("set_id").alias("_copied"), "_first").checkpoint()
    sets = filled.join(bounded_broadcast(copied), F.col("set_id") == F.col("_copied"), "left").where("_first is null or doc_id = _first")
    sets = sets.select("set_id", "doc_id", F.col("n_shingles").alias("n"), "prefix", "histogram")
    postings = _shared_postings(sets, threshold_pct)

    tested, gram_sets = _nearest_hubs(postings, sets, threshold_pct).checkpoint(), new_work_dir(spark, "gram-sets")
    links = _verified(tested, docs, sets, n, threshold_pct, gram_sets, first=True)
    roots = connected_components(links)
    # As a table: its columns pack a set's repeated values, which a checkpoint would write out each time.
    units_dir = new_work_dir(spark, "gram-units")
    found = _block_units(postings, sets, roots)
    found.write.parquet(units_dir)
    units = spark.read.schema(found.schema).parquet(units_dir)
    for nearest in (True, False):
        pairs = _likely_pairs(units, threshold_pct, nearest).join(tested, ["a", "b"], "left_anti").checkpoint()
        if pairs.isEmpty():
            continue
        tested = tested.union(pairs)
        links = links.union(_verified(pairs, docs, sets, n, threshold_pct, gram_sets, first=False))
        roots = connected_components(links)
        merged = roots.withColumnRenamed("node", "set_id").withColumnRenamed("root", "_root")
        units = units.join(merged, "set_id", "left").withColumn("root", F.coalesce("_root", "root")).drop("_root")
    return roots.withColumnRenamed("node", "set_id")


def _grouped(docs: DataFrame, n: int, threshold_pct: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``root`` (null for an empty set) and ``component_id`` of every row."""
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select("doc_id", "text")
    profiles_dir = new_work_dir(spark, "gram-profiles")
    written = gram_profiles(docs, n, threshold_pct)
    written.write.parquet(profiles_dir)
    profiles = spark.read.schema(written.schema).parquet(profiles_dir)
    roots = similar_sets(docs, profiles, n, threshold_pct)
    ids = profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    grouped = ids.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select("set_id", "root", "component_id")
    return profiles.select("doc_id", "text_hash", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(docs: DataFrame, n: int = 5, threshold_pct: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs of non-blank characters with A-Z lower-cased; a document's set
    holds its distinct ``n``-word shingles, or its whole word sequence when it has
    fewer words.  Two documents link when their sets' Jaccard similarity is at
    least ``threshold_pct`` percent; ``component_id`` is the least ``doc_id``
    reachable by links.  A null, empty or blank text has an empty set, links with
    nothing and stands alone.  Repeated rows each get their row; a null
    ``doc_id`` takes part, and its group is named by the least id that is known.
    Other columns are ignored.
    """
    return _grouped(docs, n, threshold_pct).select("doc_id", "n_shingles", "component_id")


def one_per_group(docs: DataFrame, n: int = 5, threshold_pct: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group one row with the least ``doc_id`` stays.

    Rows without an id stay only where no other of their group has one.  Rows are told
    apart by id and text, so texts that share an id are judged each on its own;
    of rows equal in both, one stays.  Documents without words are no duplicates and all stay.
    """
    id_last = F.coalesce("doc_id", F.lit(2**63 - 1))
    rows = _grouped(docs, n, threshold_pct).where("root is not null").select("root", id_last.alias("_id"), F.col("text_hash").alias("_hash"))
    rows = rows.groupBy("root", "_id", "_hash").agg(F.count(F.lit(1)).alias("_rows"))
    kept = rows.groupBy("root").agg(F.min(F.struct("_id", "_hash")).alias("_kept"), F.sum("_rows").alias("_all")).where("_all > 1")
    marked = rows.join(kept, "root").withColumn("_stays", F.struct("_id", "_hash") == F.col("_kept")).where("not _stays or _rows > 1")
    marked = bounded_broadcast(marked.select("_id", "_hash", "_stays").checkpoint())
    keyed = docs.withColumns({"_row_id": id_last, "_row_hash": F.xxhash64("text")})
    same = (F.col("_row_id") == F.col("_id")) & (F.col("_row_hash") == F.col("_hash"))
    single = keyed.join(marked, same, "left_anti")
    repeated = keyed.join(marked.where("_stays"), same, "left_semi").dropDuplicates(["_row_id", "_row_hash"])
    return single.union(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])

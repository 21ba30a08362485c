"""Even shards that keep linked documents together, by balanced label propagation.

Equal documents are linked: they form a star and are each other's neighbours.
Rows start dealt out over the shards, and the shard is a row's label.  In every
round each row asks for the label that most of its neighbours have.  Of all rows
that ask, those move that together gain the most neighbours while no shard takes
more than its quota.  The rounds end when no row can move.

Stars that the quotas left in pieces are then settled whole: each asks for the
shard that most of its rows are labelled with, or the next one that still has
room, and each shard accepts the largest that ask and refuses the others.  Rows
of stars that fit nowhere and rows without links fill the gaps at the end.  The
sizes therefore come out even whatever the links look like, and only what the
quotas force apart is cut.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.plans.scans import ordered_scan
from vintner.session import shared_dir


def quotas(total: int, shards: int) -> list[int]:
    """Rows per shard: ``total`` dealt out so that no two shards differ by more than one."""
    return [total // shards + (s < total % shards) for s in range(shards)]


def transfers(asked: dict[tuple[int, int, int], int], free: list[int]) -> dict[tuple[int, int, int], int]:
    """How many of the rows that ask may move so that they gain the most in all.

    ``asked`` counts rows by their label, the label they ask for and the neighbours each gains there.
    A shard takes in no more rows than leave it and ``free`` has room for.
    """
    entering, leaving = [0] * len(free), [0] * len(free)
    for (old, new, _), rows in asked.items():
        entering[new] += rows
        leaving[old] += rows
    if all(i - o <= room for i, o, room in zip(entering, leaving, free, strict=True)):
        return dict(asked)
    moved, left, outside = dict.fromkeys(asked, 0), list(free), len(free)
    while True:
        # Moves that could still be made or taken back, the best of each kind. Room is used up by going outside.
        steps: dict[tuple[int, int], tuple[int, int, tuple | None]] = {}
        for s, room in enumerate(left):
            steps[outside, s] = (0, sum(asked.values()) + sum(free), None)
            if room > 0:
                steps[s, outside] = (0, room, None)
        for ask, rows in asked.items():
            old, new, gain = ask
            for way, value, most in (((old, new), gain, rows - moved[ask]), ((new, old), -gain, moved[ask])):
                if most and (way not in steps or value > steps[way][0]):
                    steps[way] = (value, most, ask)
        ring = gainful_ring(steps, outside + 1)
        if not ring:
            return {ask: rows for ask, rows in moved.items() if rows}
        most = min(steps[way][1] for way in ring)
        for way in ring:
            value, _, ask = steps[way]
            if ask:
                moved[ask] += most if way == ask[:2] and value == ask[2] else -most
            elif way[1] == outside:
                left[way[0]] -= most
            else:
                left[way[1]] += most


def gainful_ring(steps: dict[tuple[int, int], tuple], places: int) -> list[tuple[int, int]]:
    """Steps that lead from a place back to it and gain something in all; empty if there are none."""
    best, before = [0] * places, [-1] * places
    for _ in range(places):
        last = -1
        for (a, b), (value, *_) in steps.items():
            if best[a] + value > best[b]:
                best[b], before[b], last = best[a] + value, a, b
        if last < 0:
            return []
    for _ in range(places):
        last = before[last]
    ring, at = [], last
    while not ring or at != last:
        ring.append((before[at], at))
        at = before[at]
    return ring


def adopt_labels(rows: DataFrame, star: str, room: list[int]) -> DataFrame:
    """``rows`` (``node``, ``star``, ``label``) after rounds in which each takes the label most of its neighbours have.

    The neighbours of a row are the other rows of its star.  No shard grows beyond its ``room``.
    """
    spark, shards = rows.sparkSession, len(room)
    while True:
        cells = rows.groupBy(star, "label").agg(F.count(F.lit(1)).alias("_rows"))
        # Equal votes go to different shards from star to star, but to the same one in every round.
        turned = F.pmod(F.col("label") + F.xxhash64(star), F.lit(shards))
        best = cells.groupBy(star).agg(F.max(F.struct("_rows", turned.alias("_turned"), "label")).alias("_best"))
        asks = cells.join(best, star).select(
            star, "label", "_rows", F.col("_best.label").alias("_wish"), (F.col("_best._rows") - F.col("_rows") + 1).alias("_gain")
        ).checkpoint()
        free, asked = list(room), {}
        for r in asks.groupBy("label", "_wish", "_gain").agg(F.sum("_rows").alias("n")).collect():
            free[r["label"]] -= r["n"]
            if r["label"] != r["_wish"]:
                asked[r["label"], r["_wish"], r["_gain"]] = r["n"]
        granted = transfers(asked, [max(0, f) for f in free])
        if not granted:
            return rows
        limits = spark.createDataFrame(
            [(*ask, upto, upto == asked[ask]) for ask, upto in granted.items()], "label int, _wish int, _gain long, _upto long, _all boolean"
        )
        asking = rows.join(asks.join(F.broadcast(limits), ["label", "_wish", "_gain"]), [star, "label"])
        moving = asking.where("_all").select("node", "_wish")
        if any(upto < asked[ask] for ask, upto in granted.items()):
            some = asking.where("not _all").withColumn("_class", F.struct("label", "_wish", "_gain"))
            ranked = ordered_scan(some, "_class", [F.col(star).asc(), F.col("node").asc()], "_nth", number_type="bigint")
            moving = moving.union(ranked.where("_nth <= _upto").select("node", "_wish"))
        rows = rows.join(moving, "node", "left").withColumn("label", F.coalesce("_wish", "label")).drop("_wish").checkpoint()


def pack(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Shards for stars, given how many there are of each size: (``around``, ``after``, ``upto``, ``shard``).

    The stars of size ``around`` numbered ``after`` + 1 to ``upto`` go to ``shard``.
    Largest first, each to the first shard that can hold it whole; what a shard
    gets is taken off ``room``.  Stars that fit nowhere are in no range.
    """
    ranges = []
    for around in sorted(sizes, reverse=True):
        after = 0
        for shard, left in enumerate(room):
            stars = min(left // around, sizes[around] - after)
            if stars:
                ranges.append((around, after, after + stars, shard))
                room[shard] -= stars * around
                after += stars
    return ranges


def open_shards(around: int, held: list[dict[int, int]], room: list[int]) -> list[int]:
    """Shards that can take one more star of size ``around`` next to the stars of that size and larger that they hold."""
    return [s for s, sizes in enumerate(held) if room[s] - sum(k * n for k, n in sizes.items() if k >= around) >= around]


def propagate(stars: DataFrame, star: str, room: list[int]) -> DataFrame:
    """``stars`` (``star``, ``around``, ``wishes``) with the ``shard`` that accepted each; null where none has room for it.

    ``around`` is a star's size and ``wishes`` lists all shards, the most wanted first.
    What the shards take is taken off ``room``.
    """
    spark = stars.sparkSession
    asking = stars.withColumns({"shard": F.get("wishes", F.lit(0)), "_held": F.lit(False)}).checkpoint()
    while True:
        # Distinct sizes are few: n of them need n * n / 2 rows.
        asked: list[dict[int, int]] = [{} for _ in room]
        waiting: Counter[int] = Counter()
        for r in asking.groupBy("shard", "around").count().collect():
            if r["shard"] is None:
                waiting[r["around"]] += r["count"]
            else:
                asked[r["shard"]][r["around"]] = r["count"]
        left = [[most] for most in room]
        held = [{around: upto for around, _, upto, _ in pack(sizes, own)} for sizes, own in zip(asked, left, strict=True)]
        refused = [(s, k, held[s].get(k, 0)) for s, sizes in enumerate(asked) for k, n in sizes.items() if held[s].get(k, 0) < n]
        waiting.update(k for _, k, _ in refused)
        free = {k: open_shards(k, held, room) for k in waiting}
        if not refused and not any(free.values()):
            room[:] = [own[0] for own in left]
            return asking.drop("_held")
        limits = F.broadcast(spark.createDataFrame(refused, "shard int, around long, _upto long"))
        others = F.broadcast(spark.createDataFrame(list(free.items()), "around long, _open array<int>"))
        # Only where a shard takes some stars of a size and refuses others does their order matter.
        ranked = ordered_scan(
            asking.join(limits, ["shard", "around"]).withColumn("_class", F.struct("shard", "around")),
            "_class", [F.col("_held").desc(), F.col(star).asc()], "_nth", number_type="bigint",
        )
        turned_away = ranked.where("_nth > _upto").select(star, F.lit(True).alias("_refused"))
        asking = (
            asking.join(turned_away, star, "left").join(others, "around", "left")
            .withColumn("_held", F.col("shard").isNotNull() & F.col("_refused").isNull())
            .withColumn("shard", F.when(F.col("_held"), F.col("shard")).otherwise(
                F.get(F.filter("wishes", lambda s: F.array_contains("_open", s)), F.lit(0))
            ))
            .select(*asking.columns).checkpoint()
        )


def place_stars(rows: DataFrame, same: str, room: list[int]) -> DataFrame:
    """``rows`` (``node``) with ``around``, the size of the row's star, and ``shard``; both null for rows without a copy.

    Rows that agree in ``same`` form a star.  Groups that no empty shard could hold
    form several stars, as large as the smallest shard.  ``shard`` is null too where no
    shard has room for the whole star; ``room`` keeps what the stars leave.
    """
    most, shards = max(1, min(room)), len(room)
    groups = rows.groupBy(same).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    marked = rows.join(groups, same, "left").checkpoint()
    copies = marked.where("_copies is not null").drop("_copies")
    numbered = ordered_scan(copies, same, [F.col("node").asc()], "_at")
    numbered = numbered.withColumn("_star", F.struct(same, F.floor((F.col("_at") - 1) / most).alias("part"))).drop("_at").checkpoint()
    dealt = numbered.select("node", "_star", F.pmod("node", F.lit(shards)).cast("int").alias("label"))
    votes = adopt_labels(dealt, "_star", room).groupBy("_star", F.col("label").alias("_label")).agg(F.count(F.lit(1)).alias("_votes"))
    # Every star counts the shards from another one on, so that equal votes spread over all shards.
    turn = F.pmod(F.xxhash64("_star"), F.lit(shards)).cast("int")
    ballot = F.struct("_votes", F.pmod(F.col("_label") + turn, F.lit(shards)).alias("_turned"), "_label")
    stars = votes.groupBy("_star").agg(F.sum("_votes").alias("around"), F.sort_array(F.collect_list(ballot), asc=False).alias("_ballots"))
    everywhere = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.pmod(s + turn, F.lit(shards)).cast("int"))
    stars = stars.select("_star", "around", F.array_union(F.col("_ballots._label"), everywhere).alias("wishes"))
    placed = numbered.join(propagate(stars, "_star", room).drop("wishes"), "_star").select(*rows.columns, "around", "shard")
    alone = marked.where("_copies is null").select(*rows.columns, F.lit(None).cast("long").alias("around"), F.lit(None).cast("int").alias("shard"))
    return placed.union(alone)


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) in one of ``shards`` shards whose row counts differ by one at most.

    Documents with equal texts are linked and share a shard where its quota allows.
    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard from 0 on.  A null text counts as empty, a
    null ``doc_id`` is kept, and repeated rows each get their own slot.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text)).alias("same"),
        F.monotonically_increasing_id().alias("node"),
    ).checkpoint()
    room = quotas(rows.count(), shards)
    placed = place_stars(rows, "same", room).checkpoint()
    # Stars that had to be split come first and meet the widest gaps, so that few shards share them.
    together = F.when(F.col("around").isNotNull(), F.col("same"))
    free = ordered_scan(
        placed.where("shard is null").withColumns({"_all": F.lit(0), "_with": together}),
        "_all", [F.col("around").desc_nulls_last(), F.col("_with").asc(), F.col("node").asc()], "_at",
    )
    shard, upto = F.lit(None).cast("int"), sum(room)
    for s in sorted(range(shards), key=lambda s: (room[s], -s)):
        shard = F.when(F.col("_at") <= upto, s).otherwise(shard)
        upto -= room[s]
    columns = ["doc_id", "size", "text_crc32", "shard", "node"]
    everyone = placed.where("shard is not null").select(columns).union(free.withColumn("shard", shard).select(columns))
    return ordered_scan(everyone, "shard", [F.col("node").asc()], "_at").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_at") - 1).cast("long").alias("slot")
    )

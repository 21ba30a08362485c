"""Judging web addresses by rules for hosts and paths, without joining them to the rule list.

A rule names a host and the start of a path and holds for the host's subdomains too, so
an address can only match a few keys: its last host labels with the start of its path.
Which of them are rules is answered by a cascade of Bloom filters (Larisch et al., 2017).
The first filter holds the rules; the second the keys of the corpus that pass the first
wrongly; the third the rules that pass the second; and so on until nothing passes.  For
every key of the corpus it was built over, the cascade's answer is exact.

All levels together take a few bytes per rule, whatever the number of addresses, and
travel as constants of the plan.  Everything here is built-in column functions.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.session import shared_dir

MAX_HASHES = 8


@dataclass
class Level:
    """One Bloom filter: 64-bit words as decimal text, which the optimizer turns into a constant array once."""

    number: int
    hashes: int
    bits: int
    words: str

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for at in self.positions(key):
            found = found & (F.getbit(F.get(words, (at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return found


def fit_level(keys: DataFrame, number: int, n: int, wrong: float) -> Level:
    """A filter of the ``n`` rows of ``keys`` that about a share ``wrong`` of other keys passes."""
    hashes = min(max(round(-math.log2(wrong)), 1), MAX_HASHES)
    bits = 64 * math.ceil(n * -hashes / math.log(1 - wrong ** (1 / hashes)) / 64)
    level = Level(number, hashes, bits, "")
    at = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("at"))
    one = F.expr("shiftleft(1L, cast(at % 64 as int))")
    words = ["0"] * (bits // 64)
    for row in at.groupBy(F.expr("cast(at div 64 as int)").alias("word")).agg(F.bit_or(one).alias("set")).toLocalIterator():
        words[row.word] = str(row.set)
    level.words = ",".join(words)
    return level


def fit_cascade(listed: DataFrame, universe: DataFrame, size: int) -> list[Level]:
    """Filters that tell ``listed`` from all other keys of ``universe`` (up to ``size`` rows, repeats allowed)."""
    listed = listed.select("key").distinct().checkpoint()
    inside, outside = listed, universe.select("key").join(listed, "key", "left_anti")
    levels: list[Level] = []
    while n := inside.count():
        # The first level lets about as many wrong keys pass as there are listed ones.
        wrong = min(n / max(size, 1), 0.25) if not levels else 0.25
        levels.append(fit_level(inside, len(levels), n, wrong))
        passed = outside.where(levels[-1].holds(F.col("key"))).distinct().checkpoint()
        inside, outside = passed, inside
    return levels


def contains(levels: list[Level], key: Column) -> Column:
    """Whether a key is listed: it passes the first level, and not (the second, and not (the third ...))."""
    found = F.lit(False)
    for level in reversed(levels):
        found = level.holds(key) & ~found
    return found


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def url_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest ``rule`` that fits and its ``verdict`` (``allow`` or ``block``).

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all
    subdomains where the address's path starts with the rule's.  Among rules of equal
    length the last in text order counts, and a key listed both ways is blocked.  What no rule
    fits, null and malformed addresses included, has a null ``rule`` and is allowed.
    The new columns replace input columns of those names; all other columns pass
    through, repeated rows stay, and an empty table gives an empty result.
    """
    shared_dir(pages.sparkSession)
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("chars"))
    shapes = [tuple(r) for r in rules.select("labels", "chars").distinct().collect()]
    host, path = host_and_path("url")
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)) for labels, chars in sorted(shapes)
    ]))
    universe, size = parsed.select(F.explode(keys).alias("key")), pages.count() * len(shapes)
    cascades = {v: fit_cascade(rules.where(F.col("verdict") == v), universe, size) for v in ("allow", "block")}
    fitting = F.transform(
        F.filter(keys, lambda k: contains(cascades["allow"], k) | contains(cascades["block"], k)),
        lambda k: F.struct(F.length(k).alias("size"), k.alias("rule")),
    )
    judged = parsed.withColumn("rule", F.array_max(fitting)["rule"])
    blocked = F.coalesce(contains(cascades["block"], F.col("rule")), F.lit(False))
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked, "block").otherwise("allow"))

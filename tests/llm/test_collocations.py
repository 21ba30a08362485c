"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vintner.llm import collocations as c


def phrases_of(text):
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(x.lower() if x.isascii() else x for x in text or "")):
        words = re.findall(r"[^\x20\x09]+", piece)
        yield from (tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))


def brute(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        counts["und" if lang is None else lang].update(phrases_of(text))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = {p[i:j] for p, n in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * n >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in found.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return Counter(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    words = ["the", "OF", "new", "york", "city", "Éa", "éa", "x-y", " ", *[f"w{i}" for i in range(30)]]
    made = [(None, None), ("en", ""), ("en", " . \t,"), (None, "new york, new york\nnew york"), ("de", "the the the the the the")]
    for k in range(300):
        text = "".join(r.choice(words[: 5 + k % 30]) + r.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(r.randrange(60)))
        made += [(r.choice(["en", "de", None]), text)] * (1 + 9 * (k % 50 == 0))
    return [*made, ("en", "new york city " * 5000)]


def test_strongest_phrases_of_each_language(spark, rows):
    docs = spark.createDataFrame([(l, t, "x") for l, t in rows], "lang string, text string, n string")
    for least, top in ((30, 2000), (3, 40)):
        assert Counter(map(tuple, c.collocations(docs, least, top).collect())) == brute(rows, least, top)
    assert c.collocations(docs.limit(0)).count() == 0


def test_common_pairs_are_dealt_over_several_tasks(spark, rows):
    docs = spark.createDataFrame([("en", 7, t) for _, t in rows], "lang string, lang_hash long, text string")
    sizes = np.zeros(c.BUCKETS, np.int64)
    known = c.census(docs, 3)
    for r in known.where("lang is null").collect():
        sizes[r.code] = r.n
    routes = c.Routes(sizes, room=400)
    assert routes.count > routes.whole > 1
    counts = Counter()
    for _, text in rows:
        counts.update(p for p in phrases_of(text) if len(p) > 1)
    expected = Counter((len(p), n) for p, n in counts.items() if n >= 3)
    for vocabulary in (None, c.vocabulary_of(known.where("word is not null and lang is not null"))):
        found = c.phrase_counts(docs, routes, 3, vocabulary).collect()
        assert Counter((len(r.words), r.n) for r in found) == expected

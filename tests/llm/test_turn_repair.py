"""Conversation repair on small made-up conversations; long ones must not depend on where blocks end."""

import hashlib
import random

import pytest

from vintner.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def report(spark, rows):
    found = turn_repair.repair_report(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_cheapest_edits(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!\n"),  # nothing to do
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut off"),  # a copy and a truncated turn
        (3, None, None, None), (3, None, None, None),  # nothing that can stay
        (None, 5, "user", "Alone."),
        (4, 0, "tool", "Who?"), (4, 1, "user", "Me."),
    ]
    empty = hashlib.sha256().hexdigest()
    assert report(spark, rows) == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Yes!\n")),
        2: (2, 0, 1, 1, 1, 7, "KDK", sha("user:One.", "assistant:cut off")),
        3: (0, 2, 0, 0, 1, 8, "DD", empty),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Alone.", "assistant:")),
        4: (0, 0, 0, 0, 1, 6, "RR", sha("user:Who?", "assistant:Me.")),
    }
    assert report(spark, []) == {}


def test_long_conversations_are_repaired_alike_in_blocks(spark, monkeypatch):
    r = random.Random(1)
    rows = [(c, t, r.choice(["user", "assistant", "system", "tool"]), r.choice(["Fine.", "cut", " ", f"Text {t}."])) for c, n in ((1, 1500), (2, 7), (3, 40)) for t in range(n)]
    whole = report(spark, rows)
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", 3)
    assert report(spark, rows) == whole
    assert len(whole[1][6]) >= 1500


@pytest.mark.parametrize("codes", ["", "s", "u", "aau", "sUa1x", "AAAA", "uuuuaaaa2S"])
def test_the_crossings_cost_what_the_forward_vector_says(codes):
    steps = [turn_repair.turn_edits(c) for c in codes]
    end, cost = turn_repair.last_state(turn_repair.forward(steps, 0))
    states = [0, *turn_repair.crossings(steps, 0, end)]
    spent = sum(steps[i][states[i]][states[i + 1]][0] for i in range(len(steps)))
    assert spent + 3 * turn_repair.MISSING[end] == cost

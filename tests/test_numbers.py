import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from vintner.functions.numbers import is_number, to_number

CASES = [
    ("1.5", 1.5), ("0.25", 0.25), (" 2.8", 2.8), ("3.1 ", 3.1), (" 9.8 \t", 9.8), ("+7.0", 7.0),
    ("-0", 0.0), ("1e-3", 0.001), ("6.0", 6.0), (" 6", 6.0), (".5", 0.5), ("5.", 5.0),
    ("x", None), ("1,5", None), ("NaN", None), ("nan", None), ("inf", None), ("n/a", None),
    ("#VALUE!", None), ("-", None), ("", None), (" ", None), ("1.2.3", None), ("1e", None), (None, None),
]


def test_valid_numbers_parse_and_junk_is_null(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "cell string")
    got = df.select("cell", to_number("cell").alias("v"), is_number("cell").alias("ok")).collect()
    for (cell, want), row in zip(CASES, got):
        assert row.cell == cell
        assert row.v == pytest.approx(want) if want is not None else row.v is None, cell
        assert row.ok is (want is not None), cell


def _python_number(cell):
    """The same rule in plain Python: trimmed text that is a signed decimal with an optional exponent."""
    if cell is None:
        return None
    t = cell.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None



CELL = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,\tnaifNAIF#/d", max_size=8),
    st.from_regex(r"\A\s?[+-]?[0-9]{1,3}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\s?\Z"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(CELL, min_size=100, max_size=300))
def test_parsing_agrees_with_plain_python(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = {r.i: r.v for r in df.select("i", to_number("cell").alias("v")).collect()}
    for i, c in enumerate(cells):
        want = _python_number(c)
        assert (got[i] is None) == (want is None), repr(c)
        if want is not None:
            assert got[i] == want, repr(c)

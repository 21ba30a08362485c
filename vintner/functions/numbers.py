"""Reading measurement text as numbers.

Lab exports hold every cell as text, and the text is dirty: padded with
white space, written with a decimal comma, or a junk token such as
``NaN``, ``n/a`` or ``#VALUE!``.  A cell counts as a number only when,
trimmed of white space, it is an optional sign, digits with at most one
decimal point and an optional exponent.  Everything else is invalid and
reads as null, so a bad cell never turns into a silently wrong value.

All helpers return Column expressions, so they stay inside whole-stage
codegen and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell before it is judged:
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# A plain signed decimal with an optional exponent, e.g. 7, -0.5, +7.0, 1e-3.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The cell with white space removed from both ends."""
    return F.trim(_as_column(c), F.lit(WHITE_SPACE))


def is_number(c: str | Column) -> Column:
    """True when the cell is a valid number, false when it is invalid, false for null."""
    return F.coalesce(trimmed(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: str | Column) -> Column:
    """The cell read as a double, or null when it is null or not a valid number."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_usable_double(c: str | Column) -> Column:
    """True for a non-null, non-NaN double."""
    col = _as_column(c)
    return col.isNotNull() & ~F.isnan(col)

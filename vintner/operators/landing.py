"""Parsing landed lab exports held as one row per text line.

A landed file is a ``;``-separated export whose line 1 is the header.  The
lines table has ``file_name``, ``line_no`` and the raw ``line``.  Parsing is
a join of each data line to its file's header on ``file_name``; cells then
map to columns by header name, so files with reordered headers align.

The header side has one row per file.  It is broadcast when a bounded
count proves it small; otherwise the shuffle join stands and adaptive
execution splits a file that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.functions.numbers import to_number
from vintner.operators.features import normalized_name
from vintner.plans.joins import bounded_broadcast
from vintner.plans.layout import spread
from vintner.schema import EXPORT_HEADER, TOTAL_ACIDITY

SEP = ";"
BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def headers(lines: DataFrame, columns: list[str] = EXPORT_HEADER) -> DataFrame:
    """One row per file: its header names (quotes removed), field count, and where each column sits.

    ``positions`` holds, for each of ``columns``, its 0-based place in the
    header or -1 when the header lacks it; it is computed once per file.
    """
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.regexp_replace(clean_line(F.col("line")), '"', ""), SEP, -1).alias("names")
    )
    positions = F.array(*[(F.array_position("names", F.lit(c)) - 1).cast("int") for c in columns])
    return head.withColumn("expected", F.size("names")).withColumn("positions", positions)


def classified_lines(lines: DataFrame, columns: list[str] = EXPORT_HEADER) -> DataFrame:
    """Every line after line 1, with its cleaned text, field count, its header and a kind.

    kind: 'blank' (empty after removing CR), 'bad_width' (field count differs
    from the header's) or 'row'.  Files without a header line are left out.
    """
    data = spread(lines.where(F.col("line_no") > 1)).withColumn("text", clean_line(F.col("line")))
    data = data.withColumn("fields", F.split(F.col("text"), SEP, -1))
    joined = data.join(bounded_broadcast(headers(lines, columns)), "file_name", "inner")
    n = F.size("fields")
    kind = (
        F.when(F.col("text") == "", "blank")
        .when(n != F.col("expected"), "bad_width")
        .otherwise("row")
    )
    return joined.withColumn("n_fields", n).withColumn("kind", kind)


def csv_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank data lines whose field count differs from their file's header."""
    return quarantined(classified_lines(lines))


def quarantined(classified: DataFrame) -> DataFrame:
    """The lines of wrong width among classified ones, with the reason."""
    bad = classified.where(F.col("kind") == "bad_width")
    reason = F.when(F.col("n_fields") < F.col("expected"), "too_few_fields").otherwise("too_many_fields")
    return bad.select("file_name", "line_no", "n_fields", "expected", reason.alias("reason"), "line")


def csv_header_check(lines: DataFrame, expected: list[str] = EXPORT_HEADER) -> DataFrame:
    """Per file: whether its header holds the expected names, and its line counts by kind."""
    head = headers(lines)
    want = F.array(*[F.lit(c) for c in expected])
    names = F.col("names")
    header_ok = (F.size(names) == len(expected)) & (F.size(F.array_distinct(names)) == len(expected)) & (
        F.size(F.array_except(names, want)) == 0
    )
    checked = head.select(
        "file_name",
        header_ok.alias("header_ok"),
        (header_ok & (names != want)).alias("reordered"),
    )
    counts = (
        classified_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.when(F.col("kind") == "blank", 1)).alias("n_blank"),
            F.count(F.when(F.col("kind") == "bad_width", 1)).alias("n_bad_width"),
            F.count(F.when(F.col("kind") == "row", 1)).alias("n_rows"),
        )
    )
    n_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        checked.join(n_lines, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name", "header_ok", "reordered", "n_lines",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_blank", "n_bad_width", "n_rows")],
        )
    )


def parsed_rows(lines: DataFrame, columns: list[str] = EXPORT_HEADER) -> DataFrame:
    """The rows a header-driven CSV read yields: file_name, line_no and one text column per header name.

    Cells map to columns by header name; an empty cell is null, other cells
    keep their text.  Blank and wrong-width lines give no row.
    """
    return cells_by_name(classified_lines(lines, columns), columns)


def cells_by_name(classified: DataFrame, columns: list[str] = EXPORT_HEADER) -> DataFrame:
    """The rows among classified lines, with one text column per header name."""
    rows = classified.where(F.col("kind") == "row")
    cells = []
    for i, c in enumerate(columns):
        cell = F.get(F.col("fields"), F.col("positions")[i])
        cells.append(F.when(cell != "", cell).alias(c))
    return rows.select("file_name", "line_no", *cells)


def feature_rows(lines: DataFrame) -> DataFrame:
    """Landed lines to feature-table rows: parsed, names normalised, total acidity derived."""
    return features_of(classified_lines(lines))


def features_of(classified: DataFrame) -> DataFrame:
    """Feature-table rows of the rows among classified lines."""
    rows = cells_by_name(classified)
    renamed = rows.toDF(*[normalized_name(c) for c in rows.columns])
    return renamed.withColumn(
        TOTAL_ACIDITY, to_number("fixed_acidity") + to_number("volatile_acidity")
    )

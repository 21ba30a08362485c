"""Feature engineering on lab samples and scoring rows.

Raw tables keep every measurement as text.  The feature step appends
``total_acidity`` (fixed plus volatile acidity) and replaces each space in
a column name by an underscore.  Model inputs are the eleven measurements
read as numbers plus ``total_acidity``, bound by column name so a table
with reordered columns scores the same.  Everything here is a projection
or a single grouped aggregate; rows move only when a small input is spread
over the cores first (see ``vintner.plans.layout``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.functions.numbers import is_number, is_usable_double, to_number
from vintner.plans.layout import spread
from vintner.schema import FEATURES, LABEL, MEASUREMENTS, SAMPLE_KEY, TOTAL_ACIDITY

#: Features read as numbers stand beside a table's own text columns under names with this prefix.
NUMBER_PREFIX = "_num_"


class ColumnNameCollision(ValueError):
    """Raised when two column names become equal after normalisation."""


def normalized_name(name: str) -> str:
    return name.replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Each space in each column name replaced by ``_``; case, order and values kept.

    Raises ``ColumnNameCollision`` when two names would become equal.
    """
    new = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ColumnNameCollision(f"columns {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)


def derive_sum_feature(
    df: DataFrame,
    left: str = "fixed_acidity",
    right: str = "volatile_acidity",
    out: str = TOTAL_ACIDITY,
) -> DataFrame:
    """Append ``out`` = number(left) + number(right); null when either is not a valid number."""
    return df.withColumn(out, to_number(F.col(f"`{left}`")) + to_number(F.col(f"`{right}`")))


def build_feature_table(df: DataFrame) -> DataFrame:
    """The feature table: names normalised, values kept as text, then ``total_acidity``."""
    return derive_sum_feature(normalize_column_names(df))


def sample_numbers(df: DataFrame, key: str = SAMPLE_KEY) -> DataFrame:
    """Labelled samples with ``key``, every feature and the label as doubles, and a ``usable`` flag.

    Usable rows have all eleven measurements and the grade as valid
    numbers; total acidity is derived from the parsed acidities.
    """
    # Each cell is parsed once; what is derived from several cells reads the numbers.
    nums = df.select(key, *[to_number(m).alias(m) for m in MEASUREMENTS], to_number(LABEL).alias("label"))
    usable = F.lit(True)
    for m in [*MEASUREMENTS, "label"]:
        usable = usable & F.col(m).isNotNull()
    total = F.col("fixed_acidity") + F.col("volatile_acidity")
    return nums.select(key, *MEASUREMENTS, total.alias(TOTAL_ACIDITY), "label", usable.alias("usable"))


def usable_samples(df: DataFrame) -> DataFrame:
    """Labelled samples whose features and grade are all valid numbers, as doubles."""
    return sample_numbers(df).where("usable").drop("usable")


@dataclass
class AssembledSamples:
    """Training rows and the rows set aside for a missing or unreadable value."""

    rows: DataFrame
    rejected: DataFrame

    def rejected_count(self) -> int:
        return self.rejected.count()


def assemble_features(df: DataFrame) -> AssembledSamples:
    """sample_ref, features (the twelve doubles in model order) and label, for usable rows."""
    nums = sample_numbers(df)
    rows = nums.where("usable").select(
        SAMPLE_KEY, F.array(*[F.col(c) for c in FEATURES]).alias("features"), "label"
    )
    return AssembledSamples(rows=rows, rejected=nums.where(~F.col("usable")).drop("usable"))


def scoring_numbers(df: DataFrame) -> tuple[list[Column], Column]:
    """Feature expressions for stored feature-table rows, and the 'all features usable' flag.

    Measurements are read as numbers; ``total_acidity`` is taken as stored
    and is unusable when null or NaN.
    """
    feats = [to_number(m).alias(m) for m in MEASUREMENTS]
    feats.append(F.col(TOTAL_ACIDITY).cast("double").alias(TOTAL_ACIDITY))
    ok = F.lit(True)
    for m in MEASUREMENTS:
        ok = ok & is_number(m)
    ok = ok & is_usable_double(F.col(TOTAL_ACIDITY))
    return feats, ok


def with_scoring_numbers(df: DataFrame) -> tuple[DataFrame, list[Column], Column]:
    """``df`` with its features read into columns named ``NUMBER_PREFIX`` + feature, those columns, and the 'all features usable' flag.

    The flag says the same as that of ``scoring_numbers`` but looks at the numbers, so each cell is parsed once.
    """
    values, _ = scoring_numbers(df)
    rows = df.select("*", *[v.alias(f"{NUMBER_PREFIX}{f}") for f, v in zip(FEATURES, values)])
    numbers = [F.col(f"{NUMBER_PREFIX}{f}") for f in FEATURES]
    return rows, numbers, reduce(Column.__and__, [is_usable_double(n) for n in numbers])


def bad_feature_columns(df: DataFrame) -> Column:
    """The names of a stored row's unusable features, in table order."""
    flags = [F.when(~is_number(m), F.lit(m)) for m in MEASUREMENTS]
    flags.append(F.when(~is_usable_double(F.col(TOTAL_ACIDITY)), F.lit(TOTAL_ACIDITY)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def unscorable_rows(scoring: DataFrame) -> DataFrame:
    """Scoring rows that cannot be scored, with the names of their bad feature columns."""
    return (
        spread(scoring).select(SAMPLE_KEY, "lot_code", "received_at", bad_feature_columns(scoring).alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
    )


def feature_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: rows, nulls, invalid and valid cells, and range and mean of valid cells.

    One aggregation pass over the table; the single result row is then
    reshaped to one row per column.
    """
    cols = columns or [c for c in df.columns if c != SAMPLE_KEY]
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        v = to_number(x)
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"nul{i}"),
            F.count(F.when(x.isNotNull() & ~is_number(x), 1)).alias(f"inv{i}"),
            F.count(v).alias(f"val{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.avg(v).alias(f"avg{i}"),
        ]
    wide = spread(df).agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"nul{i}").alias("n_null"),
                F.col(f"inv{i}").alias("n_invalid"),
                F.col(f"val{i}").alias("n_valid"),
                F.col(f"min{i}").alias("min_value"),
                F.col(f"max{i}").alias("max_value"),
                F.col(f"avg{i}").alias("mean_value"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select("n_rows", F.inline(entries)).select(
        "column", "n_rows", "n_null", "n_invalid", "n_valid", "min_value", "max_value", "mean_value"
    )

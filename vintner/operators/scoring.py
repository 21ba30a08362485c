"""Scoring tables with registered model versions.

A version's ``source`` is either ``runs:/<run id>/<artifact>``, resolved
under an artifact root, or a direct model location.  A Production lookup
resolves one registry row once, and the model location and the version
stamped on every output row both come from that row.

Scoring is a projection: MLlib evaluates the forest in the JVM inside the
same stage as the scan, and rows keep their partitions (an input arriving
in fewer partitions than there are cores is spread over them first).  A
row with an unusable feature is still scored with placeholder inputs (so
no row is dropped or split off) and its prediction is then set to null.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions import metrics as M
from vintner.functions.split import DEFAULT_SEED, DEFAULT_TEST_FRACTION, is_test_side
from vintner.operators.features import NUMBER_PREFIX, sample_numbers, with_scoring_numbers
from vintner.operators.history import serving_timeline
from vintner.operators.registry import NoProductionVersion, serving_version
from vintner.operators.training import INPUT_PREFIX, VECTOR_COL, input_name
from vintner.plans.joins import join_latest
from vintner.plans.layout import spread
from vintner.schema import FEATURES, SAMPLE_KEY

RUNS_SCHEME = "runs:/"


def artifact_path(source: str, artifact_root: str | None) -> str:
    """Where a version's model lives: ``runs:/<run>/<name>`` under the artifact root, or the source itself."""
    if source.startswith(RUNS_SCHEME):
        if not artifact_root:
            raise ValueError(f"an artifact root is needed to resolve {source!r}")
        return f"{artifact_root.rstrip('/')}/{source[len(RUNS_SCHEME):].strip('/')}"
    return source


def load_model(source: str, artifact_root: str | None = None) -> PipelineModel:
    return PipelineModel.load(artifact_path(source, artifact_root))


def _predict(model: PipelineModel, df: DataFrame, inputs: list, usable) -> DataFrame:
    """Scores ``df`` with double ``inputs`` (named like the features); null prediction where not usable."""
    base = spread(df.drop("prediction") if "prediction" in df.columns else df)
    with_inputs = base.select(
        "*",
        *[F.coalesce(expr, F.lit(0.0)).alias(input_name(f)) for f, expr in zip(FEATURES, inputs)],
        usable.alias("_usable"),
    )
    scored = model.transform(with_inputs)
    return scored.withColumn("prediction", F.when(F.col("_usable"), F.col("prediction"))).drop(
        VECTOR_COL, "_usable", *[input_name(f) for f in FEATURES]
    )


def predict_numbers(df: DataFrame, model: PipelineModel, inputs: list, out: str) -> DataFrame:
    """``df`` with the model's prediction for the double columns ``inputs`` (in feature order) in ``out``; nulls read as 0."""
    given = df.select("*", *[F.coalesce(x, F.lit(0.0)).alias(input_name(f)) for f, x in zip(FEATURES, inputs)])
    return model.transform(given).withColumnRenamed("prediction", out).drop(VECTOR_COL, *[input_name(f) for f in FEATURES])


def score_as_of(
    table: DataFrame, states: DataFrame, model_versions: DataFrame, model_name: str, artifact_root: str | None
) -> DataFrame:
    """Every row scored with the version that served Production when the row was received.

    ``states`` are successive registry states, ``model_versions`` tells where each version's model lies.
    Adds ``state_at`` (the row's registry state), ``model_version`` as text and ``prediction``; null
    where no version served, and no prediction where a feature is unusable.  All versions
    are loaded, one at most per state, but a row is evaluated by its own version only.
    """
    timeline = serving_timeline(states, model_name)
    served = {r[0] for r in timeline.select("version").distinct().collect()} - {None}
    found = model_versions.where((F.col("name") == model_name) & F.col("version").isin(sorted(served))).select("version", "source").collect()
    if missing := served - {r.version for r in found}:
        raise LookupError(f"model {model_name!r} has no stored versions {sorted(missing)}, which served Production")
    places: dict[str, list[int]] = {}
    for r in found:
        places.setdefault(artifact_path(r.source, artifact_root), []).append(r.version)
    rows = join_latest(spread(table.drop("state_at", "model_version", "prediction")), "received_at", timeline.withColumnRenamed("version", "_version"), "state_at")
    rows, inputs, usable = with_scoring_numbers(rows)
    rows = rows.select("*", usable.alias("_usable"), *[F.coalesce(x, F.lit(0.0)).alias(input_name(f)) for f, x in zip(FEATURES, inputs)])
    rows = rows.withColumn("_best", F.lit(None).cast("double"))
    for i, (place, versions) in enumerate(places.items()):
        assembler, *forests = load_model(place).stages
        if i == 0:  # the models share their inputs
            rows = assembler.transform(rows)
        # Taken up at once, the forest is only evaluated inside the condition.
        own = F.col("_usable") & F.col("_version").isin(versions)
        for forest in forests:
            rows = forest.transform(rows)
        rows = rows.withColumn("_best", F.when(own, F.col("prediction")).otherwise(F.col("_best"))).drop("prediction")
    return rows.withColumns({"model_version": F.col("_version").cast("string"), "prediction": F.col("_best")}).drop(
        "_version", "_usable", "_best", VECTOR_COL, *[c + f for f in FEATURES for c in (INPUT_PREFIX, NUMBER_PREFIX)]
    )


def score_table(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Feature-table rows (text measurements, stored total_acidity) with a ``prediction`` column appended.

    Input columns pass through unchanged; an existing ``prediction`` is replaced.
    """
    rows, numbers, usable = with_scoring_numbers(spread(df))
    return _predict(model, rows, numbers, usable).drop(*[f"{NUMBER_PREFIX}{f}" for f in FEATURES])


def score_table_with_version(df: DataFrame, model_versions: DataFrame, model_name: str, artifact_root: str | None) -> DataFrame:
    """Every row scored with the model's latest Production version, stamped with that version as text."""
    row = serving_version(model_versions, model_name)
    model = load_model(row["source"], artifact_root)
    return score_table(df, model).withColumn("model_version", F.lit(str(row["version"])))


def _scored_numbers(nums: DataFrame, model: PipelineModel, out: str = "prediction") -> DataFrame:
    """Parsed usable samples (feature doubles in their own columns) with the model's output in ``out``."""
    scored = _predict(model, nums, [F.col(f) for f in FEATURES], F.lit(True))
    return scored.withColumnRenamed("prediction", out) if out != "prediction" else scored


def score_samples_prepared(nums: DataFrame, model: PipelineModel) -> DataFrame:
    """Samples already parsed by ``usable_numbers`` scored with the model: adds ``prediction``."""
    return _scored_numbers(nums, model)


def usable_numbers(samples: DataFrame) -> DataFrame:
    """Usable labelled samples as doubles, the grade kept apart in ``quality`` so the model never sees it."""
    return sample_numbers(samples).where("usable").select(
        SAMPLE_KEY, *FEATURES, F.col("label").alias("quality")
    )


def score_samples(samples: DataFrame, model: PipelineModel) -> DataFrame:
    """Usable labelled samples scored with the grade hidden: sample_ref, quality (grade) and prediction."""
    return _scored_numbers(usable_numbers(samples), model).select(SAMPLE_KEY, "quality", "prediction")


def version_row(model_versions: DataFrame, model_name: str, version: int):
    rows = model_versions.where((F.col("name") == model_name) & (F.col("version") == version)).limit(1).collect()
    if not rows:
        raise LookupError(f"model {model_name!r} has no version {version}")
    return rows[0]


def holdout_predictions(
    samples: DataFrame, model: PipelineModel,
    seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Test-side usable samples: sample_ref, quality, prediction and error = prediction - quality."""
    test = samples.where(is_test_side(SAMPLE_KEY, seed, fraction))
    return score_samples(test, model).withColumn("error", F.col("prediction") - F.col("quality"))


def compare_with_production(
    samples: DataFrame, model_versions: DataFrame, model_name: str, candidate_version: int,
    artifact_root: str | None, seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Candidate and current Production version scored on the same usable test rows, in one pass."""
    cand = load_model(version_row(model_versions, model_name, candidate_version)["source"], artifact_root)
    try:
        prod_row = serving_version(model_versions, model_name)
    except NoProductionVersion:
        prod_row = None
    test = usable_numbers(samples.where(is_test_side(SAMPLE_KEY, seed, fraction)))
    scored = _scored_numbers(test, cand, "cand")
    if prod_row is not None:
        scored = _scored_numbers(scored, load_model(prod_row["source"], artifact_root), "prod")
    else:
        scored = scored.withColumn("prod", F.lit(None).cast("double"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        M.mse("quality", "cand").alias("candidate_mse"),
        M.mse("quality", "prod").alias("production_mse"),
    )
    pv = prod_row["version"] if prod_row is not None else None
    return agg.select(
        F.lit(model_name).alias("model_name"),
        F.lit(candidate_version).cast("int").alias("candidate_version"),
        F.lit(pv).cast("int").alias("production_version"),
        "n_test", "candidate_mse", "production_mse",
        F.coalesce(F.col("candidate_mse") < F.col("production_mse"), F.lit(pv is None)).alias("better"),
    )


UPSERT_COLUMNS = [SAMPLE_KEY, "received_at", "lot_code", "prediction", "model_version"]


def upsert_predictions(current: DataFrame | None, scored: DataFrame, merge_seq: int) -> DataFrame:
    """The prediction table after merging newly scored rows: one current row per sample_ref.

    The kept row has the greatest received_at; on equal received_at the
    later merge (greater ``merge_seq``) wins.  Merging the same rows again
    changes nothing.  A grouped max over an ordering struct reduces each
    partition before the shuffle, so a sample re-sent many times is
    combined in pieces.
    """
    incoming = scored.select(*UPSERT_COLUMNS).withColumn("_merge", F.lit(merge_seq))
    if current is not None:
        base = current.select(*UPSERT_COLUMNS, "_merge") if "_merge" in current.columns else current.select(
            *UPSERT_COLUMNS).withColumn("_merge", F.lit(-1))
        incoming = base.unionByName(incoming)
    kept = incoming.groupBy(SAMPLE_KEY).agg(
        F.max(F.struct("received_at", "_merge", "lot_code", "prediction", "model_version")).alias("k")
    )
    return kept.select(
        SAMPLE_KEY, F.col("k.received_at").alias("received_at"), F.col("k.lot_code").alias("lot_code"),
        F.col("k.prediction").alias("prediction"), F.col("k.model_version").alias("model_version"),
        F.col("k._merge").alias("_merge"),
    )


def prediction_summary_by_lot(predictions: DataFrame) -> DataFrame:
    """Per lot: rows, scored rows, mean and range of predictions, and the version that scored them."""
    p = F.col("prediction")
    return predictions.groupBy("lot_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(p).alias("n_scored"),
        F.avg(p).alias("mean_prediction"),
        F.min(p).alias("min_prediction"),
        F.max(p).alias("max_prediction"),
        F.max("model_version").alias("model_version"),
    )

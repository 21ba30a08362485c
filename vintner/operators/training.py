"""Training and tuning regression forests with MLlib.

The labelled samples stay distributed: usable rows are parsed to doubles,
split by a seeded hash of ``sample_ref`` (see ``vintner.functions.split``),
and each forest is fitted by MLlib's distributed tree learner.  Every tree
considers every feature at each split (``featureSubsetStrategy="all"``),
and a fitted model carries its feature names, so scoring binds columns by
name, never by position.

A search draws its settings from a seeded hash (trial ``t``, parameter
``q``: ``u = md5('<seed>:t:q')[:8] / 2^32``), so the same seed always gives
the same trials.  Trials share one persisted copy of the split and run a
few at a time from driver threads; each fit is itself a data-parallel job.
Only settings and metrics reach the driver, never rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions import metrics as M
from vintner.functions.split import DEFAULT_SEED, DEFAULT_TEST_FRACTION, is_test_side, unit_draw
from vintner.operators.features import sample_numbers
from vintner.schema import FEATURES, SAMPLE_KEY

# Model inputs are held in columns named with this prefix, so a scored table
# keeps its own (text) measurement columns untouched.
INPUT_PREFIX = "_in_"
VECTOR_COL = "_features"

# The search space: parameter name, low, high.  Draws are truncated to integers.
SEARCH_SPACE = [
    ("n_estimators", 10, 100),
    ("min_samples_leaf", 1, 20),
    ("max_depth", 2, 10),
]
DEFAULT_TRIALS = 10
DEFAULT_PARALLELISM = 4
#: Training rows in one partition of a small table. A fitted forest depends on the partitions, so they follow the rows, never the machine.
ROWS_PER_PARTITION = 25_000
#: From this many partitions on, they grow in size as well as in number.
SMALL_PARTITIONS = 12


def input_name(feature: str) -> str:
    return f"{INPUT_PREFIX}{feature}"


def model_inputs(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds the prefixed double input columns from the feature columns of the same name."""
    return df.select("*", *[F.col(f).cast("double").alias(input_name(f)) for f in features])


def partitions_for(rows: int) -> int:
    """In how many partitions ``rows`` training rows are kept: one for every ``ROWS_PER_PARTITION`` at first, then by the square root.

    At every level of a forest each partition sends the statistics of all nodes, whatever
    its size, so partitions of a fixed size would make the shuffle many times the table.
    """
    small = rows / ROWS_PER_PARTITION
    return max(1, math.ceil(min(small, math.sqrt(SMALL_PARTITIONS * small))))


def laid_out(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` placed by a hash of its rows' contents in sorted partitions, as many as ``partitions_for`` its rows.

    The bootstrap draws rows by partition and position, so the same rows and seed
    give the same forest on any machine.
    """
    count = partitions or partitions_for(df.count())
    return df.repartition(count, *df.columns).sortWithinPartitions(*df.columns)


def _megabytes(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    t = text.strip().lower().rstrip("b")
    return int(float(t[:-1]) * units[t[-1]]) if t and t[-1] in units else int(int(t) / (1024 * 1024))


def split_stats_budget_mb(spark: SparkSession) -> int:
    """Memory each tree-fitting task may spend on split statistics, from the configured heap.

    A quarter of the heap shared by the task slots that run at once (the
    driver's heap and cores in local mode, an executor's otherwise), kept
    between 16 and 256 MB, MLlib's default.
    """
    conf = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        heap = _megabytes(conf.get("spark.driver.memory", "1g"))
        slots = spark.sparkContext.defaultParallelism
    else:
        heap = _megabytes(conf.get("spark.executor.memory", "1g"))
        slots = int(conf.get("spark.executor.cores", "1"))
    return max(16, min(256, heap // (4 * max(1, slots))))


def forest_pipeline(
    num_trees: int, min_leaf_size: int, max_depth: int, seed: int = DEFAULT_SEED, stats_budget_mb: int = 256,
    bootstrap: bool = True, features: Sequence[str] = FEATURES, label: str = "label",
) -> Pipeline:
    """An assembler bound to the feature names, then a regression forest (bootstrapped by default).

    Both keep their names of features and label when the model is saved.
    """
    assembler = VectorAssembler(inputCols=[input_name(f) for f in features], outputCol=VECTOR_COL)
    forest = RandomForestRegressor(
        featuresCol=VECTOR_COL,
        labelCol=label,
        predictionCol="prediction",
        numTrees=int(num_trees),
        minInstancesPerNode=int(min_leaf_size),
        maxDepth=int(max_depth),
        featureSubsetStrategy="all",
        seed=seed,
        # Rows find their node by walking the trees. Stored node ids take a number
        # per row and tree in memory and in every checkpoint, many times the rows themselves.
        cacheNodeIds=False,
        maxMemoryInMB=int(stats_budget_mb),
        bootstrap=bootstrap,
    )
    return Pipeline(stages=[assembler, forest])


@dataclass
class Split:
    """The usable labelled rows of one seeded split, ready for fitting."""

    train: DataFrame
    test: DataFrame
    cached: DataFrame | None = None
    partitions: int = 1

    def unpersist(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def training_split(
    samples: DataFrame,
    seed: int = DEFAULT_SEED,
    fraction: float = DEFAULT_TEST_FRACTION,
    persist: bool = True,
    partitions: int | None = None,
) -> Split:
    """Usable samples with model inputs, split by the seeded key hash.

    The parsed rows are persisted once (memory, spilling to disk) because
    every trial reads them; the train and test sides are filters over that
    copy, whose layout (see ``laid_out``) makes forests reproducible.
    """
    partitions = partitions or partitions_for(samples.count())
    raw = laid_out(samples, partitions)
    cols = [SAMPLE_KEY, "label", *[input_name(f) for f in FEATURES]]
    # Parse every cell once: the usable flag is kept as a column of the
    # persisted copy and filtered there, rather than re-parsed in a filter.
    rows = (
        model_inputs(sample_numbers(raw))
        .withColumn("_is_test", is_test_side(SAMPLE_KEY, seed, fraction))
        .select(*cols, "usable", "_is_test")
    )
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    usable = rows.where(F.col("usable"))
    train = usable.where(~F.col("_is_test")).select(*cols)
    test = usable.where(F.col("_is_test")).select(*cols)
    return Split(train=train, test=test, cached=rows if persist else None, partitions=partitions)


def fits_at_once(spark: SparkSession, partitions: int, most: int) -> int:
    """How many forests to fit side by side on rows in ``partitions``, ``most`` at best.

    Several small fits keep all cores busy.  A large one does so alone, and every fit
    holds its own copy of the rows with a count per tree, so it need not share the memory.
    """
    return max(1, min(most, 8 * spark.sparkContext.defaultParallelism // partitions))


def fit_random_forest(
    train: DataFrame, num_trees: int, min_leaf_size: int, max_depth: int, seed: int = DEFAULT_SEED,
    bootstrap: bool = True, features: Sequence[str] = FEATURES, label: str = "label",
) -> PipelineModel:
    """A fitted forest pipeline.  ``train`` needs the prefixed inputs of ``features`` and the column ``label``."""
    budget = split_stats_budget_mb(train.sparkSession)
    return forest_pipeline(num_trees, min_leaf_size, max_depth, seed, budget, bootstrap, features, label).fit(train)


def holdout_metrics(model: PipelineModel, test: DataFrame) -> dict:
    """n, mse, mae and r2 of the model on ``test``, as one aggregation."""
    row = model.transform(test).agg(*M.regression_aggs("label", "prediction")).collect()[0]
    return row.asDict()


def evaluate_trial(split: Split, num_trees: int, min_leaf_size: int, max_depth: int, seed: int = DEFAULT_SEED):
    """Fit one candidate on the train side and score it on the test side.

    Returns (model, metrics) with metrics n_test, mse, mae, r2, loss = mse, status 'ok'.
    """
    model = fit_random_forest(split.train, num_trees, min_leaf_size, max_depth, seed)
    m = holdout_metrics(model, split.test)
    return model, {
        "n_test": m["n"], "mse": m["mse"], "mae": m["mae"], "r2": m["r2"], "loss": m["mse"], "status": "ok",
    }


def draw_settings(spark: SparkSession, n_trials: int = DEFAULT_TRIALS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The seeded draws: trial_index and the truncated num_trees, min_leaf_size, max_depth."""
    t = F.col("id")
    cols = [t.cast("int").alias("trial_index")]
    out_names = {"n_estimators": "num_trees", "min_samples_leaf": "min_leaf_size", "max_depth": "max_depth"}
    for name, lo, hi in SEARCH_SPACE:
        raw = F.lit(float(lo)) + unit_draw(seed, t, name) * F.lit(float(hi - lo))
        cols.append(F.floor(raw).cast("int").alias(out_names[name]))
    return spark.range(n_trials).select(*cols)


def child_run_id(search_id: str, trial_index: int) -> str:
    return hashlib.md5(f"{search_id}:{trial_index}".encode()).hexdigest()


@dataclass
class SearchResult:
    """Trial rows of one search, and where each trial's model was saved."""

    search_id: str
    trials: list[dict]
    model_paths: dict[int, str] = field(default_factory=dict)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [
                (t["trial_index"], t["num_trees"], t["min_leaf_size"], t["max_depth"],
                 t["mse"], t["mae"], t["r2"], t["status"])
                for t in self.trials
            ],
            "trial_index int, num_trees int, min_leaf_size int, max_depth int, "
            "mse double, mae double, r2 double, status string",
        )


class SearchFailed(RuntimeError):
    """Raised when every trial of a search fails."""


def hyperparameter_search(
    split: Split,
    settings: list[dict],
    search_id: str,
    artifact_root: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    seed: int = DEFAULT_SEED,
    artifact_name: str = "model",
) -> SearchResult:
    """Evaluate every trial on the shared split, up to ``parallelism`` at a time.

    A failing trial is recorded with status 'failed' and null metrics; the
    others go on.  With ``artifact_root``, trial t's model is saved under
    ``<artifact_root>/<child run id>/<artifact_name>``.  Raises ``SearchFailed`` if
    every trial fails.
    """

    def run(s: dict) -> dict:
        out = dict(s, mse=None, mae=None, r2=None, status="failed")
        try:
            model, m = evaluate_trial(split, s["num_trees"], s["min_leaf_size"], s["max_depth"], seed)
            out.update(mse=m["mse"], mae=m["mae"], r2=m["r2"], status="ok")
            if artifact_root:
                path = f"{artifact_root}/{child_run_id(search_id, s['trial_index'])}/{artifact_name}"
                model.write().overwrite().save(path)
                out["model_path"] = path
        except Exception as e:  # one bad trial must not stop the search
            out["error"] = f"{type(e).__name__}: {e}"
            out.update(mse=None, mae=None, r2=None, status="failed")
        return out

    # Start the costliest trials first (trees x leaves at full depth), so the
    # longest fit overlaps the others instead of running alone at the end.
    ordered = sorted(settings, key=lambda s: -s["num_trees"] * 2 ** s["max_depth"])
    with ThreadPoolExecutor(max_workers=fits_at_once(split.train.sparkSession, split.partitions, parallelism)) as pool:
        trials = sorted(pool.map(run, ordered), key=lambda r: r["trial_index"])
    if not any(t["status"] == "ok" for t in trials):
        raise SearchFailed("every trial failed: " + "; ".join(t.get("error", "") for t in trials))
    paths = {t["trial_index"]: t["model_path"] for t in trials if "model_path" in t}
    return SearchResult(search_id=search_id, trials=trials, model_paths=paths)


def best_trial(trials: list[dict]) -> dict:
    """The trial with the least finite mse; ties go to the lower trial_index."""
    ok = [t for t in trials if t["mse"] is not None and not math.isnan(t["mse"])]
    return min(ok, key=lambda t: (t["mse"], t["trial_index"]))


def record_runs(
    trials: DataFrame,
    experiment_id: int,
    run_name: str,
    search_id: str,
) -> DataFrame:
    """A finished search as runs rows: one parent holding the least mse as loss, one child per trial.

    Run ids derive from ``search_id`` (parent) and ``search_id:trial_index``
    (children), so recomputing the rows gives the same ids.
    """
    settings = F.create_map(
        F.lit("n_estimators"), F.col("num_trees").cast("double"),
        F.lit("min_samples_leaf"), F.col("min_leaf_size").cast("double"),
        F.lit("max_depth"), F.col("max_depth").cast("double"),
    )
    ok = F.col("mse").isNotNull()
    scores = F.when(ok, F.create_map(
        F.lit("mse"), F.col("mse"), F.lit("mae"), F.col("mae"), F.lit("r2"), F.col("r2"),
    )).otherwise(F.create_map().cast("map<string,double>"))
    children = trials.select(
        F.md5(F.concat_ws(":", F.lit(search_id), F.col("trial_index").cast("string"))).alias("run_id"),
        F.lit(search_id).alias("parent_run_id"),
        F.lit(experiment_id).cast("bigint").alias("experiment_id"),
        F.lit(None).cast("string").alias("run_name"),
        F.when(ok, "FINISHED").otherwise("FAILED").alias("status"),
        settings.alias("params"),
        scores.alias("metrics"),
    )
    parent = trials.agg(F.min("mse").alias("loss")).select(
        F.lit(search_id).alias("run_id"),
        F.lit(None).cast("string").alias("parent_run_id"),
        F.lit(experiment_id).cast("bigint").alias("experiment_id"),
        F.lit(run_name).alias("run_name"),
        F.lit("FINISHED").alias("status"),
        F.create_map().cast("map<string,double>").alias("params"),
        F.when(F.col("loss").isNotNull(), F.create_map(F.lit("loss"), F.col("loss")))
        .otherwise(F.create_map().cast("map<string,double>")).alias("metrics"),
    )
    return parent.unionByName(children)

"""Learn each job run's chance of ending in failure, and check it on later runs.

A run's features are what is known when it starts: its job, the cluster shape
from its run document (node type, worker count, spot or on-demand), its
configuration tag and its start hour (UTC). The label is the run's final
state: ``FAILED`` or ``TIMEDOUT`` is a failure, ``SUCCEEDED`` is not. Canceled
and unfinished runs carry no label (they were stopped, or have not ended,
before they could do either); they are scored but not used for learning.

The model is an L2-regularised logistic regression (Spark ML, trained by
distributed L-BFGS), over one-hot categories and the log worker count.
Learning uses the runs that started before the last ``test_days`` days of the
data; those later runs are held out to measure the model (``evaluate``). The
regularisation strength is chosen on the last ``test_days`` of the learning
runs (fit on the earlier ones, keep the strength with the least validation log
loss), then the model is refit on all learning runs. When features carry
little signal the strongest setting wins and predictions stay near the base
rate instead of chasing noise.

Plan: one aggregation of the timeline per run (start, final state, tag), one
aggregation of the run documents per run (the latest fetch), a join on run ID,
then the pipeline. Category indexers keep a label list per feature on the
driver, bounded by the number of jobs, node types and tags, not by runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.plans.estimates import parse_run_specs

FAILED_STATES = ["FAILED", "TIMEDOUT"]
LABELLED_STATES = FAILED_STATES + ["SUCCEEDED"]
CATEGORIES = ["job_id", "config_name", "node_type", "spot_text", "start_hour_text"]
DEFAULT_TEST_DAYS = 30
REG_PARAM_GRID = [0.01, 0.1, 1.0, 10.0]
#: A task learns from up to so many runs; with fewer runs in all there is one task for each core.
RUNS_PER_TASK = 500_000


def run_features(timeline: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per run of the timeline: features known at start, final state and label."""
    final = F.max(F.when(F.col("result_state").isNotNull(), F.struct("period_end_time", "result_state")))
    runs = timeline.groupBy("run_id").agg(
        F.min("job_id").alias("job_id"),
        F.min("period_start_time").alias("run_start_time"),
        final["result_state"].alias("result_state"),
        F.min(F.try_element_at("custom_tags", F.lit("config_name"))).alias("config_name"),
    )
    shape = parse_run_specs(specs).select("run_id", "node_type", "workers", "spot")
    state = F.col("result_state")
    return runs.join(shape, "run_id", "left").select(
        "run_id",
        "job_id",
        "run_start_time",
        F.coalesce("config_name", F.lit("(none)")).alias("config_name"),
        F.coalesce("node_type", F.lit("(unknown)")).alias("node_type"),
        "workers",
        F.coalesce(F.col("spot").cast("string"), F.lit("(unknown)")).alias("spot_text"),
        F.hour("run_start_time").cast("string").alias("start_hour_text"),
        F.log1p(F.coalesce(F.col("workers"), F.lit(0)).cast("double")).alias("log_workers"),
        state.alias("result_state"),
        F.when(state.isin(LABELLED_STATES), state.isin(FAILED_STATES).cast("double")).alias("label"),
    )


def with_split(
    features: DataFrame, test_days: int = DEFAULT_TEST_DAYS, names: tuple[str, str] = ("train", "test")
) -> DataFrame:
    """Adds ``split``: ``test`` for runs starting in the last ``test_days`` days, else ``train``."""
    cutoff = features.agg(F.max("run_start_time")).first()[0]
    if cutoff is None:
        return features.withColumn("split", F.lit(names[0]))
    boundary = F.lit(cutoff) - F.expr(f"INTERVAL {int(test_days)} DAYS")
    return features.withColumn("split", F.when(F.col("run_start_time") > boundary, names[1]).otherwise(names[0]))


def feature_pipeline() -> Pipeline:
    """Category indexes, one-hot vectors and the assembled ``features`` column."""
    indexer = StringIndexer(
        inputCols=CATEGORIES, outputCols=[f"{c}_idx" for c in CATEGORIES], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + ["log_workers"], outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler])


def _regression(reg_param: float) -> LogisticRegression:
    return LogisticRegression(labelCol="label", featuresCol="features", regParam=reg_param, elasticNetParam=0.0)


def _log_loss(probability, label):
    p = F.least(F.greatest(probability, F.lit(1e-12)), F.lit(1 - 1e-12))
    return -(label * F.log(p) + (1 - label) * F.log(1 - p))


def choose_reg_param(vectors: DataFrame, validation_days: int, grid: list[float] = REG_PARAM_GRID) -> float:
    """The strength with the least log loss on the last ``validation_days`` of the ``train`` runs.

    ``vectors`` holds the runs with their ``features`` column; only the
    regression is refit per strength.
    """
    train = vectors.where(F.col("split") == "train").drop("split")
    inner = with_split(train, validation_days, ("fit", "validation"))
    fit = inner.where((F.col("split") == "fit") & F.col("label").isNotNull())
    validation = inner.where((F.col("split") == "validation") & F.col("label").isNotNull())
    if fit.limit(1).count() == 0 or validation.limit(1).count() == 0 or fit.select("label").distinct().count() < 2:
        return max(grid)
    losses = {}
    for reg in grid:
        probability = vector_to_array(F.col("probability"))[1]
        losses[reg] = (
            _regression(reg).fit(fit).transform(validation).agg(F.avg(_log_loss(probability, F.col("label"))))
        ).first()[0]
    return min(grid, key=lambda reg: (losses[reg], -reg))


def fit_failure_model(train: DataFrame, reg_param: float) -> PipelineModel:
    """Feature stages and the regression fitted on the labelled runs of ``train``."""
    labelled = train.where(F.col("label").isNotNull())
    features = feature_pipeline().fit(labelled)
    regression = _regression(reg_param).fit(features.transform(labelled))
    return PipelineModel(stages=[*features.stages, regression])


def score_runs(model: PipelineModel, runs: DataFrame) -> DataFrame:
    scored = model.transform(runs)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "run_id",
        "job_id",
        "run_start_time",
        "config_name",
        "node_type",
        "workers",
        F.col("spot_text").alias("spot"),
        F.col("start_hour_text").cast("int").alias("start_hour"),
        "result_state",
        F.col("label").cast("boolean").alias("failed"),
        "split",
        probability.alias("failure_probability"),
    )


def run_failure_classifier(
    timeline: DataFrame, specs: DataFrame, test_days: int = DEFAULT_TEST_DAYS, reg_param: float | None = None
) -> DataFrame:
    """Every run with its learned failure probability; the model learns from the ``train`` runs only.

    The feature stages are fitted once on the labelled ``train`` runs and the
    feature vectors cached; choosing the strength refits only the regression.
    Each step of a regression sends one gradient per task, as long as there are
    jobs, so the vectors lie in few partitions.
    """
    known = run_features(timeline, specs).cache()
    tasks = max(timeline.sparkSession.sparkContext.defaultParallelism, -(-known.count() // RUNS_PER_TASK))
    runs = with_split(known, test_days)
    train_labelled = runs.where((F.col("split") == "train") & F.col("label").isNotNull())
    features = feature_pipeline().fit(train_labelled)
    vectors = features.transform(runs).select(*runs.columns, "features").repartition(tasks, "run_id").cache()
    if reg_param is None:
        reg_param = choose_reg_param(vectors, test_days)
    regression = _regression(reg_param).fit(vectors.where((F.col("split") == "train") & F.col("label").isNotNull()))
    known.unpersist()
    return score_runs(PipelineModel(stages=[regression]), vectors)


def evaluate(scored: DataFrame, split: str = "test") -> dict:
    """Labelled runs of one split: count, observed and predicted failure rate, log loss, base-rate log loss, AUC.

    The base rate is the failure rate of the ``train`` runs, the best constant
    a model without features could learn.
    """
    labelled = scored.where(F.col("failed").isNotNull())
    base_rate = labelled.where(F.col("split") == "train").agg(F.avg(F.col("failed").cast("double"))).first()[0]
    part = labelled.where(F.col("split") == split).withColumn("y", F.col("failed").cast("double"))
    row = part.agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("y").alias("observed_rate"),
        F.avg("failure_probability").alias("predicted_rate"),
        F.avg(_log_loss(F.col("failure_probability"), F.col("y"))).alias("log_loss"),
        F.avg(_log_loss(F.lit(base_rate), F.col("y"))).alias("base_log_loss"),
    ).first()
    result = row.asDict()
    result["base_rate"] = base_rate
    evaluator = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="failure_probability")
    result["auc"] = evaluator.evaluate(part) if row["runs"] else None
    return result

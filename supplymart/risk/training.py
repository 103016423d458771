"""Random forest training. Encoders are fitted per model, on its training data only, to prevent target leakage.

Each model version is a directory containing `model` and `encoders`, and is never overwritten.
"""

import functools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.errors import JobError
from supplymart.risk.features import feature_columns, fit_encoders, with_rates
from supplymart.risk.model import RiskModel, load_model
from supplymart.risk.predictors import MlModel
from supplymart.session import run_concurrently
from supplymart.sources.literals import create_literal_df
from supplymart.sources.scratch import materialize, working_copy, write_and_reload
from supplymart.sources.table import scan

_METRICS_SCHEMA = "n_train bigint, n_test bigint, n_late bigint, auc double"
_TRIALS_SCHEMA = (
    "max_depth int, fold int, n_train bigint, n_valid bigint, n_late bigint, auc double"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The seed makes training reproducible on the same input."""

    trees: int = 20
    max_depth: int = 6
    min_leaf_facts: int = 5
    seed: int = 7


DEFAULT_SETTINGS = ForestSettings()


class Trial(NamedTuple):
    """Cross-validation result for one depth and fold. `auc` is None unless both splits contain both classes."""

    max_depth: int
    fold: int
    n_train: int
    n_valid: int
    n_late: int
    auc: float | None


@contextmanager
def training_examples(labelled: DataFrame, encoders: DataFrame) -> Iterator[DataFrame]:
    """Yield feature vectors and labels, cached within the context because training scans them several times."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    examples_df = with_rates(labelled, encoders).select(
        array_to_vector(F.array(*feature_columns())).alias("features"),
        F.col("late").cast("double").alias("label", metadata=label_metadata),
    )
    try:
        yield examples_df.persist()
    finally:
        examples_df.unpersist()


def fit_forest(examples_df: DataFrame, settings: ForestSettings) -> MlModel:
    """Fit a random forest on the output of `training_examples`."""
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_facts,
        seed=settings.seed,
    )
    return MlModel(classifier.fit(examples_df))


def save_encoders(labelled: DataFrame, version_dir: str) -> DataFrame:
    """Fit encoders, save them under `version_dir`, and return them."""
    return write_and_reload(fit_encoders(labelled), f"{version_dir}/encoders")


def train_version(
    labelled: DataFrame, version_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> RiskModel:
    """Fit encoders and a random forest, and save both under `version_dir`."""
    encoders = save_encoders(labelled, version_dir)
    with training_examples(labelled, encoders) as examples_df:
        forest = fit_forest(examples_df, settings)
    forest.model.save(f"{version_dir}/model")
    return RiskModel(forest, encoders)


def load_version(spark: SparkSession, version_dir: str) -> RiskModel:
    """Load a model saved by `train_version`."""
    return load_model(spark, f"{version_dir}/model", f"{version_dir}/encoders")


def read_metrics(spark: SparkSession, version_dir: str) -> DataFrame:
    """Read the evaluation metrics written by `train_and_test`."""
    return scan(spark, _METRICS_SCHEMA, [f"{version_dir}/metrics"])


def area_under_roc(predictions_df: DataFrame) -> float:
    """Compute the exact ROC AUC of the `chance` score against the `late` label. Both classes must be present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance", numBins=0)
    return evaluator.evaluate(
        predictions_df.select("chance", F.col("late").cast("double").alias("label"))
    )


def train_and_test(
    labelled: DataFrame,
    split_date: date,
    version_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on facts issued before `split_date`, then reload the saved model and score all facts.

    Test set metrics are written to `<version_dir>/metrics`.
    """
    spark = labelled.sparkSession
    split = F.when(F.col("issued") < split_date, "train").otherwise("test")
    is_test = F.col("split") == "test"
    with working_copy(labelled.withColumn("split", split), "labelled") as facts_df:
        n_train, n_test, n_late = facts_df.agg(
            *map(F.count_if, (~is_test, is_test, is_test & F.col("late")))
        ).first()
        if not n_train:
            raise JobError(
                f"no dispatch with a known outcome was issued before {split_date}"
            )
        train_version(facts_df.filter(~is_test), version_dir, settings)
        predictions_df = (
            load_version(spark, version_dir)
            .predict(facts_df)
            .select("id_hecho", "split", "late", "chance")
        )
        predictions_df = materialize(predictions_df, "predictions")

    auc = (
        area_under_roc(predictions_df.filter(is_test))
        if _has_both_labels(n_test, n_late)
        else None
    )
    create_literal_df(
        spark, [(n_train, n_test, n_late, auc)], _METRICS_SCHEMA
    ).write.parquet(f"{version_dir}/metrics")
    return predictions_df.withColumnRenamed("chance", "probability")


def retrain_quarterly(
    labelled: DataFrame, models_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each quarter of the latest year with a model trained only on outcomes known before that quarter.

    Each model is saved to `<models_dir>/<quarter start date>`. If a quarter's training data lacks either late or
    on-time dispatches, no model is trained and its probabilities are null.
    """

    def predict_quarter(quarter_start: date) -> DataFrame:
        train_df = facts_df.filter(F.greatest("issued", "left") < quarter_start)
        n_train, n_late = _count_labels(train_df)
        quarter_df = facts_df.filter(F.trunc("issued", "quarter") == quarter_start)
        if _has_both_labels(n_train, n_late):
            quarter_df = train_version(
                train_df, f"{models_dir}/{quarter_start}", settings
            ).predict(quarter_df)
        else:
            quarter_df = quarter_df.withColumn("chance", F.lit(None).cast("double"))
        return quarter_df.select(
            "id_hecho",
            F.lit(quarter_start).alias("quarter_start"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            "late",
            F.col("chance").alias("probability"),
        )

    with working_copy(labelled, "labelled") as facts_df:
        year = facts_df.agg(F.max(F.year("issued"))).first()[0] or date.today().year
        quarter_dfs = run_concurrently(
            facts_df.sparkSession,
            predict_quarter,
            [date(year, m, 1) for m in (1, 4, 7, 10)],
        )
        return materialize(
            functools.reduce(DataFrame.union, quarter_dfs), "predictions"
        )


def tune_depth(
    labelled: DataFrame,
    version_dir: str,
    depths: Sequence[int] = (3, 6, 9),
    n_folds: int = 3,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate `depths`, refit the best one on all facts, save that model, and return the trial results.

    Folds are assigned by issue month, which keeps a voucher's lines in the same fold. Ties go to the smaller depth.
    """
    spark = labelled.sparkSession

    def evaluate_fold(fold: int) -> list[Trial]:
        train_df = facts_df.filter(F.col("fold") != fold)
        validation_df = facts_df.filter(F.col("fold") == fold)
        (n_train, n_train_late), (n_valid, n_late) = _count_labels(
            train_df
        ), _count_labels(validation_df)
        if not (
            _has_both_labels(n_train, n_train_late)
            and _has_both_labels(n_valid, n_late)
        ):
            return [
                Trial(depth, fold, n_train, n_valid, n_late, None) for depth in depths
            ]
        encoders = materialize(fit_encoders(train_df), "encoders")
        with training_examples(train_df, encoders) as examples_df:
            forests = run_concurrently(
                spark,
                lambda d: fit_forest(examples_df, replace(settings, max_depth=d)),
                depths,
            )
        aucs = run_concurrently(
            spark,
            lambda rf: area_under_roc(RiskModel(rf, encoders).predict(validation_df)),
            forests,
        )
        return [
            Trial(depth, fold, n_train, n_valid, n_late, auc)
            for depth, auc in zip(depths, aucs, strict=True)
        ]

    def compute_mean_auc(depth: int) -> float:
        return fmean(
            [
                trial.auc
                for trial in trials
                if trial.max_depth == depth and trial.auc is not None
            ]
            or [0.0]
        )

    with working_copy(
        labelled.withColumn("fold", F.month("issued") % n_folds), "labelled"
    ) as facts_df:
        trials = [
            trial
            for fold_trials in run_concurrently(spark, evaluate_fold, range(n_folds))
            for trial in fold_trials
        ]
        best_depth = max(sorted(depths), key=compute_mean_auc)
        if any(trial.n_valid for trial in trials):
            train_version(
                facts_df, version_dir, replace(settings, max_depth=best_depth)
            )
    trials_df = create_literal_df(spark, trials, _TRIALS_SCHEMA).withColumn(
        "chosen", F.col("max_depth") == best_depth
    )
    return write_and_reload(trials_df, f"{version_dir}/trials")


def _count_labels(labelled: DataFrame) -> tuple[int, int]:
    return tuple(labelled.agg(F.count("*"), F.count_if("late")).first())


def _has_both_labels(n_total: int, n_late: int) -> bool:
    return 0 < n_late < n_total

"""Loading and scoring for the risk model, which combines a predictor with its target encoders."""

import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.errors import JobError
from supplymart.functions.numbers import to_hundredths
from supplymart.risk.features import (
    CATEGORIES,
    feature_columns,
    unscored,
    with_categories,
    with_rates,
)
from supplymart.risk.predictors import MlModel, Predictor, PythonEstimator, StoredForest
from supplymart.schemas import DISPATCH_FACT, RISK_RATE, RISK_TREE, to_ddl
from supplymart.sources import filesystem
from supplymart.sources.literals import create_literal_df
from supplymart.sources.star import StarSchema
from supplymart.sources.table import scan

try:
    from joblib import load as load_pickle
except ImportError:
    from pickle import load as load_pickle

MAX_PICKLE_BYTES = 256 * 2**20

_PICKLE_SUFFIX = ".pkl"


def probability_to_score(probability: Column) -> Column:
    """Round a probability to two decimal places and cast it to the stored score type."""
    return to_hundredths(probability).cast(DISPATCH_FACT["riesgo_sal"])


@dataclass(frozen=True)
class RiskModel:
    """A predictor and its encoders. Feature order: the encoded rates of `categories`, then quantity and amount."""

    predictor: Predictor
    encoders: DataFrame
    categories: Sequence[str] = CATEGORIES

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability `chance` to a batch or streaming DataFrame with category and amount columns."""
        encoded = with_rates(df, self.encoders, self.categories)
        predictions = self.predictor.predict(
            encoded, feature_columns(self.categories), "chance"
        )
        return predictions.select(*df.columns, "chance")

    def fill_scores(
        self,
        facts: DataFrame,
        star: StarSchema,
        hot_location_ids: Iterable[int] | None = None,
    ) -> DataFrame:
        """Fill in missing scores and return all facts with a `scored_now` flag.

        The flag is true for previously unscored facts that match both the location and programme dimensions.
        Facts that already have a score bypass the joins.
        """
        predictions = self.predict(
            with_categories(unscored(facts), star, "left", hot_location_ids)
        )
        newly_scored = predictions.withColumn(
            "riesgo_sal",
            F.when(F.col("has_members"), probability_to_score(F.col("chance"))),
        )
        has_score = F.col("riesgo_sal").isNotNull()
        already_scored = facts.filter(has_score).withColumn("scored_now", F.lit(False))
        return already_scored.union(newly_scored.select(*facts.columns, has_score))


def load_model(spark: SparkSession, model_path: str, encoders_path: str) -> RiskModel:
    """Load a model with its encoders.

    The model is a saved Spark ML model, a pickled estimator (`.pkl`) or a Parquet table of trees. The encoders are a
    Parquet table or a pickled `{category: {value: rate}}` dict. Unpickling can execute code, so load only trusted files.

    Categories without an encoder are omitted from the features. Trees stored in a table reference features by index,
    however, so they always receive all five, with the neutral rate substituted for a missing encoder.
    """
    filesystem.require_path(spark, model_path, "risk model")
    filesystem.require_path(spark, encoders_path, "risk encoders")
    encoders = _load_encoders(spark, encoders_path)
    if model_path.endswith(_PICKLE_SUFFIX):
        predictor = PythonEstimator(spark, _unpickle(spark, model_path))
    elif filesystem.exists(spark, f"{model_path}/metadata"):
        predictor = MlModel(DefaultParamsReader.loadParamsInstance(model_path, spark))
    else:
        return RiskModel(
            StoredForest(scan(spark, to_ddl(RISK_TREE), [model_path])), encoders
        )
    return RiskModel(predictor, encoders, _get_encoded_categories(encoders))


def _unpickle(spark: SparkSession, path: str) -> object:
    if filesystem.size(spark, path) > MAX_PICKLE_BYTES:
        raise JobError(f"{path} is too large to be sent to the executors")
    return load_pickle(io.BytesIO(filesystem.read_bytes(spark, path)))


def _load_encoders(spark: SparkSession, path: str) -> DataFrame:
    if not path.endswith(_PICKLE_SUFFIX):
        return scan(spark, to_ddl(RISK_RATE), [path])
    encoders = _unpickle(spark, path)
    rates = [
        (name, str(value), float(rate))
        for name, encoder in encoders.items()
        for value, rate in encoder.items()
    ]
    return create_literal_df(spark, rates, to_ddl(RISK_RATE))


def _get_encoded_categories(encoders: DataFrame) -> tuple[str, ...]:
    has_encoder = encoders.agg(
        *(F.bool_or(F.col("feature") == name).alias(name) for name in CATEGORIES)
    ).first()
    return tuple(name for name in CATEGORIES if has_encoder[name])

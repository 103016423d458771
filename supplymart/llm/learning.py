"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.llm.frames import sample_stratified, map_texts, replace_invalid_utf8
from supplymart.sources.literals import create_literal_df
from supplymart.sources.scratch import materialize

FOLDS = 5
MAX_LABELS = 1000


def is_held_out() -> Column:
    """Return whether the document is in the 20% evaluation holdout, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of up to `max_examples` rows with `doc_id`, `label`, `weight` and full `text`.

    `labels` must have `doc_id` and `label`; rows with a null in either are ignored. Sampling is even across labels, so
    rare labels are included in full, and `weight` (mean 1) restores the original label distribution. Duplicate ids
    count once, using the maximum label and text. Ids with no document are dropped. Only sampled texts are shuffled.
    """
    spark = documents.sparkSession
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    stratum_sizes = create_literal_df(
        spark,
        label_counts.items(),
        f"{labels.select('label').schema.toDDL()}, size bigint",
    )
    sampled = sample_stratified(
        labels.join(F.broadcast(stratum_sizes), "label"),
        "doc_id",
        F.col("size"),
        max_examples,
    )
    label_by_id = dict(sorted(sampled.select("doc_id", "label").collect()))

    sample_counts = Counter(label_by_id.values())
    total = sum(label_counts.values())
    weighted_rows = [
        (
            doc_id,
            label,
            label_counts[label] / total * len(label_by_id) / sample_counts[label],
        )
        for doc_id, label in label_by_id.items()
    ]
    weighted_labels = create_literal_df(
        spark, weighted_rows, f"{labels.schema.toDDL()}, weight double"
    )
    texts = documents.select(
        "doc_id", replace_invalid_utf8(F.col("text")).alias("text")
    ).join(F.broadcast(weighted_labels), "doc_id")
    examples = texts.groupBy("doc_id", "label", "weight").agg(
        F.max("text").alias("text")
    )
    return materialize(
        examples.repartition(spark.sparkContext.defaultParallelism), "examples"
    )


def build_feature_matrix(
    examples: DataFrame, featurize: Callable[[pa.Array], np.ndarray], num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the features, labels and weights of sampled examples. Executors send `num_features` values per text."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        values = featurize(texts).astype(np.float32).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_features, values
        )

    features_col = map_texts(featurize_batch, "array<float>", F.col("text")).alias(
        "features"
    )
    table = (
        examples.select("doc_id", "label", "weight", features_col)
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(table.num_rows, num_features)
    )
    return (
        matrix,
        table["label"].to_numpy(),
        table["weight"].to_numpy().astype(np.float32),
    )


def optimize_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam (Kingma and Ba, ICLR 2015), using linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        for param, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, compute_gradients(), strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= rate * (1 - step / (steps + 1)) * direction


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the sigmoid 1 / (1 + exp(-x)) without overflow."""
    return np.exp(-np.logaddexp(0, -logits))

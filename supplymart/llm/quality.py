"""A quality classifier: pooled random-indexing word vectors, a two-layer network, and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.llm.frames import map_texts
from supplymart.llm.learning import (
    optimize_adam,
    sample_examples,
    build_feature_matrix,
    logistic,
)
from supplymart.llm.random_indexing import (
    POOLED_WIDTHS,
    WordVectors,
    build_word_vectors,
)

QUALITY_THRESHOLD = 0.3
MAX_EXAMPLES = 8000

_HIDDEN_UNITS = 32
_CALIBRATION_FOLDS = 3
_REGULARIZATION = 0.1


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Network":
        """Minimise the weighted log loss. With no examples only the L2 penalty applies, and all logits go to zero.

        Output weights are initialised with alternating signs; otherwise all hidden units would fit the majority class.
        """
        rng = np.random.default_rng(0)
        num_examples = max(len(features), 1)
        mean = features.sum(axis=0) / num_examples
        # Scale each pooled statistic to a total variance of 1, so that high-dimensional ones do not dominate.
        widths = np.repeat(POOLED_WIDTHS, POOLED_WIDTHS).astype(np.float32)
        network = cls(
            mean,
            spread=np.sqrt(
                widths * (np.square(features - mean).sum(axis=0) / num_examples + 1e-6)
            ),
            hidden=0.05
            * rng.standard_normal((features.shape[1], _HIDDEN_UNITS), np.float32),
            hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
            output=np.resize(np.float32([0.1, -0.1]), _HIDDEN_UNITS),
            output_bias=np.zeros(1, np.float32),
        )
        inputs, labels = (features - mean) / network.spread, labels.astype(np.float32)

        def compute_gradients() -> tuple[np.ndarray, ...]:
            activations = network.activations(inputs)
            output_errors = (
                logistic(activations @ network.output + network.output_bias) - labels
            ) * weights
            hidden_errors = np.outer(output_errors, network.output) * (activations > 0)
            return (
                inputs.T @ hidden_errors + _REGULARIZATION * network.hidden,
                hidden_errors.sum(axis=0),
                output_errors @ activations + _REGULARIZATION * network.output,
                output_errors.sum(keepdims=True),
            )

        optimize_adam(
            [network.hidden, network.hidden_bias, network.output, network.output_bias],
            compute_gradients,
            200,
            0.02,
        )
        return network

    def activations(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden-layer activations for standardised inputs."""
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return (
            self.activations((features - self.centre) / self.spread) @ self.output
            + self.output_bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated quality classifier. Takes about 8 MB for any corpus, nearly all for the word vector table."""

    vectors: WordVectors
    network: Network
    temperature: float

    def score(self, text: Column) -> Column:
        """Return the probability that the text is high quality. Long texts are not truncated.

        No other column is read, so every row is scored and identical texts get the same score. A null or empty text is
        scored as an all-zero feature vector.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                logistic(
                    self.network.logits(self.vectors.pool(texts)) / self.temperature
                ),
                pa.float64(),
            )

        return map_texts(score_batch, "double", text)


def train_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all documents, and the network on at most `max_examples` (see `sample_examples`).

    `labels` has `doc_id` and `label`, which is 1 for high quality and 0 for low; other values are ignored. The
    temperature is fitted on out-of-fold logits. If all examples belong to one class, every text is predicted as that
    class; with no examples, every text scores 0.5.
    """
    vectors = build_word_vectors(documents)
    examples = sample_examples(
        documents, labels.filter(F.col("label").isin(0, 1)), max_examples
    )
    features, targets, weights = build_feature_matrix(
        examples, vectors.pool, sum(POOLED_WIDTHS)
    )
    oof_logits = np.zeros(len(targets))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = np.arange(len(targets)) % _CALIBRATION_FOLDS == fold
        oof_logits[held_out] = Network.fit(
            features[~held_out], targets[~held_out], weights[~held_out]
        ).logits(features[held_out])
    return QualityModel(
        vectors,
        Network.fit(features, targets, weights),
        fit_temperature(oof_logits, targets, weights),
    )


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature (logit divisor) that minimises the log loss (Guo et al., ICML 2017).

    Labels are smoothed as in Platt (1999); otherwise a perfectly classified sample would drive the temperature to zero.
    """
    num_positive = (labels == 1).sum()
    num_negative = (labels == 0).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    temperatures = np.geomspace(0.1, 10, 201)
    scaled = logits / temperatures[:, None]
    return float(
        temperatures[np.argmin((np.logaddexp(0, scaled) - targets * scaled) @ weights)]
    )

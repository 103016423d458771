"""A toxicity classifier that feeds averaged character n-gram embeddings to a linear softmax layer.

The design follows Joulin et al. (EACL 2017). There are no word-level embeddings, so an unseen misspelling is scored by
the n-grams it shares with known words. Abusive words are a small part of a toxic text, and the remaining n-grams would
dilute their signal. Only the most informative n-grams are therefore embedded, and each is weighted in the average by
its log-count ratio (Wang and Manning, ACL 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.llm.frames import map_texts, iter_text_slices, replace_invalid_utf8
from supplymart.llm.learning import optimize_adam, sample_examples, build_feature_matrix
from supplymart.llm.words import character_ngrams

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 12_000
MAX_SUBWORDS = 1024

_NGRAM_SIZES = (3, 4, 5, 6)
_HASH_BITS = 22
_DIMENSIONS = 16
# Added to each text's n-gram total so that a single spurious n-gram cannot dominate the score of a very short text.
_PADDING = 1000
# An n-gram's contribution saturates at this relative frequency so that one repeated word cannot dominate the score.
_FULL_WEIGHT_FREQUENCY = 0.001
_REGULARIZATION = 0.2


@dataclass(frozen=True)
class Subwords:
    """The subword vocabulary: the hash buckets that have an embedding, and their weights in the average."""

    buckets: np.ndarray
    weights: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return capped, weighted subword frequencies per text. Multiply by the embeddings to get their average."""
        num_features = len(self.buckets)
        bucket_to_feature = np.zeros(2**_HASH_BITS, np.min_scalar_type(num_features))
        bucket_to_feature[self.buckets] = np.arange(1, num_features + 1)
        cells = [np.empty(0, np.int64)]
        totals = np.full(len(texts), _PADDING)
        for text_idx, bucket in character_ngrams(texts, _NGRAM_SIZES, _HASH_BITS):
            feature_ids = bucket_to_feature[bucket]
            in_vocab = np.flatnonzero(feature_ids)
            cells.append(
                text_idx[in_vocab].astype(np.int64) * num_features
                + feature_ids[in_vocab]
                - 1
            )
            totals += np.diff(
                np.searchsorted(
                    text_idx, np.arange(len(texts) + 1, dtype=text_idx.dtype)
                )
            )
        freq = np.bincount(
            np.concatenate(cells), minlength=len(texts) * num_features
        ).reshape(len(texts), num_features)
        return (
            np.minimum(freq / (totals * _FULL_WEIGHT_FREQUENCY)[:, None], 1)
            * self.weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's parameters. Model size depends only on the number of subwords."""

    subwords: Subwords
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Long texts are not truncated.

        No other column is read, so every row is scored and identical texts get identical scores. A null or empty text
        scores the same as one with no known subwords. Invalid UTF-8 is replaced with U+FFFD.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.chances(self.subwords.shares(texts) @ self.embeddings)[:, 1],
                pa.float64(),
            )

        return map_texts(score_batch, "double", replace_invalid_utf8(text))

    def chances(self, text_embeddings: np.ndarray) -> np.ndarray:
        """Return the softmax probabilities of the clean and toxic classes."""
        logits = text_embeddings @ self.output + self.bias
        return np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    subwords: int = MAX_SUBWORDS,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on at most `max_examples` documents (see `sample_examples`).

    `labels` has `doc_id` and `label` (1 for toxic, 0 for clean); other label values are ignored. If only one class is
    present, the model always predicts that class. With no examples, it always predicts clean.
    """
    examples = sample_examples(
        documents, labels.filter(F.col("label").isin(0, 1)), max_examples
    )
    vocabulary = _select_informative_subwords(examples, subwords)
    features, targets, sample_weights = build_feature_matrix(
        examples, vocabulary.shares, len(vocabulary.buckets)
    )
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        vocabulary,
        embeddings=0.01
        * rng.standard_normal((features.shape[1], _DIMENSIONS), np.float32),
        output=0.2 * rng.standard_normal((_DIMENSIONS, 2), np.float32),
        bias=np.array([1, -1], np.float32),
    )
    one_hot_targets = np.eye(2, dtype=np.float32)[targets.astype(int)]

    def compute_gradients() -> tuple[np.ndarray, ...]:
        text_embeddings = features @ model.embeddings
        errors = (model.chances(text_embeddings) - one_hot_targets) * sample_weights[
            :, None
        ]
        return (
            (errors.T @ features).T @ model.output.T
            + _REGULARIZATION * model.embeddings,
            text_embeddings.T @ errors + _REGULARIZATION * model.output,
            errors.sum(axis=0),
        )

    optimize_adam(
        [model.embeddings, model.output, model.bias],
        compute_gradients,
        steps=150,
        rate=0.05,
    )
    return model


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score strictly below `threshold`, preserving all columns and duplicate rows."""
    return documents.filter(model.score(F.col("text")) < threshold)


def _select_informative_subwords(examples: DataFrame, limit: int) -> Subwords:
    """Select up to `limit` n-gram buckets with the highest information gain (lowest conditional label entropy)."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**_HASH_BITS), np.int32)
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                ngrams = character_ngrams(batch["text"][rows], _NGRAM_SIZES, _HASH_BITS)
                pairs = [
                    _sorted_unique(row.astype(np.int64) << _HASH_BITS | bucket)
                    for row, bucket in ngrams
                ]
                row, bucket = np.divmod(
                    _sorted_unique(np.concatenate([np.empty(0, np.int64), *pairs])),
                    2**_HASH_BITS,
                )
                np.add.at(
                    counts.ravel(),
                    batch["label"][rows].to_numpy()[row] << _HASH_BITS | bucket,
                    np.int32(1),
                )
        seen_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [seen_buckets, *counts[:, seen_buckets]], ["bucket", "clean", "toxic"]
        )

    labelled_df = examples.select(F.col("label").cast("bigint"), "text")
    num_clean, num_toxic = labelled_df.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    if not num_clean or not num_toxic:
        return Subwords(np.empty(0, np.int64), np.empty(0))
    partial_counts_df = labelled_df.mapInArrow(
        count_doc_frequencies, "bucket bigint, clean int, toxic int"
    )
    counts_df = partial_counts_df.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    cond_entropy = _entropy(clean, toxic) + _entropy(
        num_clean - clean, num_toxic - toxic
    )
    smoothing = 4 / (num_clean + num_toxic)
    log_ratio = F.abs(
        F.log((toxic / num_toxic + smoothing) / (clean / num_clean + smoothing))
    )
    top_k = (
        counts_df.orderBy(cond_entropy, "bucket")
        .limit(limit)
        .select("bucket", log_ratio.alias("ratio"))
        .toArrow()
    )
    ratios = top_k["ratio"].to_numpy()
    return Subwords(top_k["bucket"].to_numpy(), ratios / ratios.max(initial=1e-9))


def _entropy(*counts: Column) -> Column:
    return -sum(
        F.when(count > 0, count * F.log(count / sum(counts))).otherwise(0)
        for count in counts
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]

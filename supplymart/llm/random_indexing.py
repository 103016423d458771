"""Word vectors by random indexing (Kanerva et al., CogSci 2000), computed in a single pass over the corpus.

Every word has a fixed, sparse, random index vector, and a context vector that is the sum of the index vectors of its
neighbours. Words are hashed into a fixed number of buckets, so the table has the same size for any corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.llm.frames import iter_text_slices
from supplymart.llm.words import (
    ASCII_ALPHANUMERIC,
    ASCII_PUNCTUATION,
    NON_ASCII_BYTES,
    split_words,
)

NUM_BUCKETS = 2**15
DIMENSIONS = 64
# Number of features in each statistic returned by `WordVectors.pool`.
POOLED_WIDTHS = (DIMENSIONS, DIMENSIONS, 1, 1, 1, 1)

# The non-zero entries of an index vector.
_SIGNS = np.array([1, 1, -1, -1])
_CHUNK_WORDS = 4096


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash bucket, combining its index vector with the distinctive part of its context vector."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all word vectors of each text into a feature vector, which is all zero if the text has no words.

        The features are the vectors' mean and standard deviation, the norm of the mean, the mean cosine similarity
        between words at lags 1 and 2 (to detect repetition), and the log word count.
        """
        buckets, bounds = _hash_words_to_buckets(texts)
        sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
        similarity_sums = np.zeros((len(texts), 2))
        ones = np.ones(_CHUNK_WORDS, np.float32)
        for text_index, (text_start, text_end) in enumerate(pairwise(bounds.tolist())):
            for start in range(text_start, text_end, _CHUNK_WORDS):
                with_lookahead = self.table.take(
                    buckets[start : min(start + _CHUNK_WORDS + 2, text_end)], axis=0
                )
                vectors = with_lookahead[:_CHUNK_WORDS]
                sums[text_index] += ones[: len(vectors)] @ vectors
                sum_squares[text_index] += ones[: len(vectors)] @ np.square(vectors)
                similarity_sums[text_index] += [
                    np.vdot(with_lookahead[lag:], with_lookahead[:-lag])
                    for lag in (1, 2)
                ]
        counts = np.maximum(np.diff(bounds), 1)[:, None]
        means = sums / counts
        stddevs = np.sqrt(np.maximum(sum_squares / counts - means**2, 0))
        return np.column_stack(
            [
                means,
                stddevs,
                np.linalg.norm(means, axis=1),
                similarity_sums / counts,
                np.log(counts),
            ]
        )


def build_word_vectors(documents: DataFrame) -> WordVectors:
    """Build word vectors from each word's left and right neighbours in `text`, with one table of partial sums per task.

    Case is preserved and a run of punctuation counts as a word, since both help distinguish prose from noise.
    """
    nonzero_dims = (
        np.random.default_rng(0)
        .random((NUM_BUCKETS, DIMENSIONS))
        .argsort(axis=1)[:, : len(_SIGNS)]
        .astype(np.uint8)
    )
    columns = [f"sum{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_BUCKETS, DIMENSIONS), np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                _accumulate_context_vectors(
                    sums,
                    nonzero_dims,
                    *_hash_words_to_buckets(batch["text"][text_slice]),
                )
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["row", *columns]
        )

    schema = ", ".join(f"{name} bigint" for name in ["row", *columns])
    partial_sums = documents.select(F.col("text").cast("string")).mapInArrow(
        sum_contexts, schema
    )
    buckets, *totals = partial_sums.groupBy("row").sum(*columns).toArrow().columns

    contexts, index_vectors = np.zeros((2, NUM_BUCKETS, DIMENSIONS), np.float32)
    contexts[buckets.to_numpy()] = np.column_stack(
        [total.to_numpy() for total in totals]
    )
    index_vectors[np.arange(NUM_BUCKETS)[:, None], nonzero_dims] = _SIGNS
    # Project out the common direction: frequent words occur in all contexts, so their contribution is uninformative.
    contexts, common_direction = _l2_normalize(contexts), _l2_normalize(
        contexts.sum(axis=0, keepdims=True)
    )
    return WordVectors(
        _l2_normalize(
            _l2_normalize(index_vectors)
            + contexts
            - contexts @ common_direction.T * common_direction
        )
    )


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(
        texts, ASCII_ALPHANUMERIC + NON_ASCII_BYTES, ASCII_PUNCTUATION, lower=False
    )
    return (words.hashes() % np.uint64(NUM_BUCKETS)).astype(np.int64), words.bounds


def _accumulate_context_vectors(
    sums: np.ndarray, nonzero_dims: np.ndarray, buckets: np.ndarray, bounds: np.ndarray
) -> None:
    """Add neighbours' index vectors to `sums` in place. A right neighbour's vector is reversed to encode word order."""
    has_previous = np.ones(len(buckets) + 1, bool)
    has_previous[bounds] = False
    right_indices = np.flatnonzero(has_previous)
    left = buckets[right_indices - 1]
    right = buckets[right_indices]
    for dims, sign in zip(nonzero_dims.T, _SIGNS):
        np.add.at(sums.ravel(), right * DIMENSIONS + dims[left], sign)
        np.add.at(
            sums.ravel(), left * DIMENSIONS + (DIMENSIONS - 1 - dims[right]), sign
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

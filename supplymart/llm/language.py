"""Two-stage language identification: predict the family, then the language within that family.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed character n-grams. A within-family SVM is
trained on only its two languages, so its weights focus on the features that distinguish closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.llm.frames import map_texts, replace_invalid_utf8
from supplymart.llm.learning import sample_examples, build_feature_matrix, logistic
from supplymart.llm.words import character_ngrams

UNDETERMINED = "und"
MAX_EXAMPLES = 3000
# Maximum number of families, or of languages per family. Keeps a classifier, which is sent to every task, below 80 MB.
MAX_CLASSES = 100

# ISO 639-1 codes of closely related languages.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_NGRAM_SIZES = (1, 2, 3)
_HASH_BITS = 12
_SVM_COST = 10.0
# Scales margins so that a text exactly on an SVM's margin gets 98% confidence.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class Tournament:
    """One-vs-one classifier with an SVM per pair of `names`. A positive margin is a vote for the pair's first class."""

    names: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Tournament":
        """Train each pairwise SVM on the examples of its two classes."""
        names = np.unique(labels)
        if len(names) > MAX_CLASSES:
            raise ValueError(
                f"{len(names)} languages or families compete; group them into families of {MAX_CLASSES}"
            )
        pairs = list(combinations(names, 2))
        weights = np.zeros((len(pairs), features.shape[1]), np.float32)
        biases = np.zeros(len(pairs))
        for pair_idx, (positive, negative) in enumerate(pairs):
            weights[pair_idx], biases[pair_idx] = _fit_linear_svm(
                features, 1.0 * (labels == positive) - (labels == negative)
            )
        return cls(names, weights, biases)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and a confidence based on its minimum margin. Confidence breaks ties."""
        margins = features @ self.weights.T + self.biases
        votes = np.zeros((len(features), len(self.names)))
        min_margins = np.full((len(features), len(self.names)), np.inf)
        for pair_idx, pair in enumerate(combinations(range(len(self.names)), 2)):
            for class_idx, margin in zip(
                pair, (margins[:, pair_idx], -margins[:, pair_idx])
            ):
                votes[:, class_idx] += margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], margin
                )
        confidence = logistic(_MARGIN_SLOPE * min_margins)
        predictions = np.argmax(votes + confidence / 2, axis=1)
        return (
            self.names[predictions],
            confidence[np.arange(len(features)), predictions],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: Tournament
    languages: Mapping[str, Tournament]

    def identify(self, text: Column) -> Column:
        """Predict a struct of `family`, `lang` and `score` (0 to 1) from the full, untruncated text.

        No other column is read, so every row gets a prediction and identical texts get the same one. Null text and
        text without letters return `und` with score 0, as does all text if the model had no training examples. Ties
        go to the first class by name. Invalid UTF-8 bytes are replaced with U+FFFD, which is not a letter.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            family, lang = np.full((2, len(texts)), UNDETERMINED, object)
            score = np.zeros(len(texts))
            features = _extract_ngram_features(texts)
            rows_with_letters = np.flatnonzero(
                pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            )
            if self.languages:
                family[rows_with_letters], score[rows_with_letters] = (
                    self.families.decide(features[rows_with_letters])
                )
            for family_name, classifier in self.languages.items():
                rows = rows_with_letters[family[rows_with_letters] == family_name]
                lang[rows], confidence = classifier.decide(features[rows])
                score[rows] *= confidence
            return pa.StructArray.from_arrays(
                [family, lang, score], ["family", "lang", "score"]
            )

        return map_texts(
            predict_batch,
            "family string, lang string, score double",
            replace_invalid_utf8(text),
        )


def train_language_model(
    documents: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` of up to `max_examples` documents, sampled evenly across languages.

    Rows with a null id, a null `lang` or no letters in the text are ignored; see also `sample_examples`. A language
    missing from `families` is treated as its own family. Allow at least 100 examples per language.
    """
    examples = sample_examples(
        documents,
        documents.select("doc_id", F.col("lang").alias("label")),
        max_examples,
    )
    features, languages, _ = build_feature_matrix(
        examples.filter(F.col("text").rlike(r"\p{L}")),
        _extract_ngram_features,
        2**_HASH_BITS,
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )
    language_classifiers = {
        family: Tournament.fit(
            features[family_labels == family], languages[family_labels == family]
        )
        for family in np.unique(family_labels)
    }
    return LanguageModel(Tournament.fit(features, family_labels), language_classifiers)


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's n-gram frequencies, giving a unit vector that no one n-gram dominates."""
    counts = np.zeros((len(texts), 2**_HASH_BITS), np.int32)
    for text_indices, buckets in character_ngrams(texts, _NGRAM_SIZES, _HASH_BITS):
        np.add.at(counts.ravel(), text_indices << _HASH_BITS | buckets, np.int32(1))
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with squared hinge loss using dual coordinate descent (Hsieh et al., ICML 2008).

    `targets` is 1 or -1 for training examples and 0 for excluded rows. Feature rows must be unit vectors.
    """
    weights = np.zeros(features.shape[1], np.float32)
    bias = 0.0
    alphas = np.zeros(len(targets))
    regularization = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(50):
        max_delta = 0.0
        for row in rng.permutation(np.flatnonzero(targets)):
            gradient = (
                targets[row] * (features[row] @ weights + bias)
                - 1
                + regularization * alphas[row]
            )
            if delta := max(-gradient / (2 + regularization), -alphas[row]):
                alphas[row] += delta
                weights += np.float32(delta * targets[row]) * features[row]
                bias += delta * targets[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.005:
            break
    return weights, bias

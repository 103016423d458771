"""Detect license statements anywhere in a text using MinHash LSH over sliding windows (Broder, 1997).

Templates are grouped into size classes, and each text is split into windows per class. Windows overlap enough that any
statement fits entirely in one, and are narrow enough that this window is similar to the statement's template. That
minimum Jaccard similarity determines the number of bands. Templates that share a band with a window become candidates,
which are verified by containment: the fraction of the template's shingles in the window, comparing words, not hashes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from supplymart.llm.frames import map_texts
from supplymart.llm.license_texts import TEMPLATES
from supplymart.llm.words import ASCII_ALPHANUMERIC, Words, mix64, split_words

MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-6
MAX_TEMPLATE_BYTES = 8 * 2**20

_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2
_LEADING_BITS = 20
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return `doc_id`, sorted `licenses` and `matches` in text order for each row, without a shuffle.

    Each match has the `license`, the `containment` of the template's three-word shingles, and `start` and `end` UTF-8
    byte offsets. Words are case-insensitive runs of ASCII letters and digits. A statement that meets `min_containment`
    is missed with probability at most `false_negative_rate`. When several templates match the same words, the one with
    the highest score (matched minus missing shingles) is kept, with ties broken by license name.

    Null or empty text yields empty lists. Duplicate rows and rows with a null id are preserved. Other columns are
    ignored, and empty input yields no rows. Templates are sent to every task and must not exceed MAX_TEMPLATE_BYTES.
    """
    scanner = _Scanner(templates, min_containment, false_negative_rate)
    matches = map_texts(
        scanner.scan,
        from_arrow_type(pa.list_(_MATCH_TYPE)).simpleString(),
        F.col("text"),
    )
    licenses = F.sort_array(F.array_distinct("matches.license"))
    return documents.select("doc_id", matches.alias("matches")).select(
        "doc_id", licenses.alias("licenses"), "matches"
    )


def compute_num_bands(similarity: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within `false_negative_rate` at the given Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**_ROWS_PER_BAND))
        )
    )


@dataclass(frozen=True, eq=False)
class _Template:
    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray

    @classmethod
    def of(cls, name: str, text: str) -> "_Template":
        words = split_words(pa.array([text]), ASCII_ALPHANUMERIC)
        shingle_starts, hashes = words.shingles(_SHINGLE_WORDS)
        if not len(hashes):
            raise ValueError(
                f"a template of {name} has fewer than {_SHINGLE_WORDS} words"
            )
        return cls(
            name,
            frozenset(
                words.spelled(start, start + _SHINGLE_WORDS) for start in shingle_starts
            ),
            hashes,
        )


@dataclass(frozen=True)
class _Match:
    license: str
    containment: float
    evidence: int
    first_words: tuple[int, ...]


class _BandIndex:
    """LSH band index for templates whose lengths differ by less than a factor of two."""

    def __init__(
        self,
        templates: list[_Template],
        min_containment: float,
        false_negative_rate: float,
    ) -> None:
        max_length = max(len(template.hashes) for template in templates)
        min_shingles = min(len(template.shingles) for template in templates)
        # Allow a statement to have as many inserted words as missing words.
        padded_length = int(max_length * (2 - min_containment))
        self.stride = max(max_length // 2, 1)
        self.width = padded_length + self.stride - 1
        self.needed = next(
            count
            for count in range(1, min_shingles + 1)
            if count / min_shingles >= min_containment
        )
        num_bands = compute_num_bands(
            min_containment
            * min_shingles
            / (self.width + (1 - min_containment) * min_shingles),
            false_negative_rate,
        )
        self._seeds = mix64(
            np.arange(1, num_bands * _ROWS_PER_BAND + 1, dtype=np.uint64)
        )
        self._by_band = defaultdict(list)
        for template in templates:
            for band in self._bands(template.hashes):
                self._by_band[band].append(template)

    def retrieve(self, hashes: np.ndarray) -> set[_Template]:
        return {
            template
            for band in self._by_band.keys() & self._bands(hashes)
            for template in self._by_band[band]
        }

    def _bands(self, hashes: np.ndarray) -> list[int]:
        signature = mix64(hashes[:, None] ^ self._seeds).min(axis=0)
        return signature.reshape(-1, _ROWS_PER_BAND).sum(axis=1).tolist()


class _Scanner:
    def __init__(
        self,
        license_texts: Mapping[str, Sequence[str]],
        min_containment: float,
        false_negative_rate: float,
    ) -> None:
        if not (0 < min_containment <= 1 and 0 < false_negative_rate < 1):
            raise ValueError(
                "the containment and the chance of a miss must lie between 0 and 1"
            )
        if (
            sum(
                len(text.encode())
                for variants in license_texts.values()
                for text in variants
            )
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(f"the templates exceed {MAX_TEMPLATE_BYTES} bytes")
        self._min_containment = min_containment
        templates = [
            _Template.of(name, text)
            for name, variants in license_texts.items()
            for text in variants
        ]
        by_size = defaultdict(list)
        for template in templates:
            by_size[len(template.hashes).bit_length()].append(template)
        self._classes = [
            _BandIndex(size_class, min_containment, false_negative_rate)
            for size_class in by_size.values()
        ]
        self._hashes = frozenset(
            value for template in templates for value in template.hashes.tolist()
        )
        self._leading_bits = np.zeros(2**_LEADING_BITS, bool)
        self._leading_bits[[value >> 64 - _LEADING_BITS for value in self._hashes]] = (
            True
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ASCII_ALPHANUMERIC)
        shingle_starts, hashes = words.shingles(_SHINGLE_WORDS)
        in_template = self._in_any_template(hashes)
        text_bounds = np.searchsorted(shingle_starts, words.bounds)
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx in np.unique(words.text_of(shingle_starts[in_template])):
            text_slice = slice(text_bounds[text_idx], text_bounds[text_idx + 1])
            for match in _select_best_matches(
                self._matches(
                    words,
                    shingle_starts[text_slice],
                    hashes[text_slice],
                    in_template[text_slice],
                )
            ):
                start = words.starts[match.first_words[0]] - words.offsets[text_idx]
                end = (
                    words.ends[match.first_words[-1] + _SHINGLE_WORDS - 1]
                    - words.offsets[text_idx]
                )
                matches_by_text[text_idx].append(
                    (match.license, match.containment, start, end)
                )
        return pa.array(matches_by_text, pa.list_(_MATCH_TYPE))

    def _in_any_template(self, hashes: np.ndarray) -> np.ndarray:
        in_template = self._leading_bits[hashes >> np.uint64(64 - _LEADING_BITS)]
        in_template[in_template] = [
            value in self._hashes for value in hashes[in_template].tolist()
        ]
        return in_template

    def _matches(
        self,
        words: Words,
        shingle_starts: np.ndarray,
        hashes: np.ndarray,
        in_template: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield all verified matches in one text. Windows with too few template shingles to match are not hashed."""
        cumulative_hits = np.concatenate([[0], np.cumsum(in_template)])
        for band_index in self._classes:
            starts = np.arange(0, len(hashes), band_index.stride)
            window_hits = (
                cumulative_hits[np.minimum(starts + band_index.width, len(hashes))]
                - cumulative_hits[starts]
            )
            for start in starts[window_hits >= band_index.needed].tolist():
                window = slice(start, start + band_index.width)
                yield from self._verified(
                    band_index.retrieve(hashes[window]),
                    words,
                    shingle_starts[window][in_template[window]],
                )

    def _verified(
        self, candidates: set[_Template], words: Words, shingle_starts: np.ndarray
    ) -> Iterator[_Match]:
        shingles = {
            start: words.spelled(start, start + _SHINGLE_WORDS)
            for start in shingle_starts.tolist()
        }
        for template in candidates:
            num_matched = len(template.shingles.intersection(shingles.values()))
            num_shingles = len(template.shingles)
            if num_matched / num_shingles >= self._min_containment:
                matched_starts = tuple(
                    start
                    for start, shingle in shingles.items()
                    if shingle in template.shingles
                )
                yield _Match(
                    template.license,
                    num_matched / num_shingles,
                    num_matched - (num_shingles - num_matched),
                    matched_starts,
                )


def _select_best_matches(matches: Iterator[_Match]) -> list[_Match]:
    """Greedily select matches by `evidence` score, skipping any with at least half of its shingles already covered."""

    def sort_key(match: _Match) -> tuple:
        return -match.evidence, match.license, len(match.first_words), match.first_words

    covered_starts: set[int] = set()
    selected = []
    for match in sorted(set(matches), key=sort_key):
        if 2 * len(covered_starts.intersection(match.first_words)) < len(
            match.first_words
        ):
            covered_starts.update(match.first_words)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_words)

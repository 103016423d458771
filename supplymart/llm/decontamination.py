"""Detect benchmark contamination in documents with a prefix-filtered set similarity join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of positional word shingles, ordered by ascending corpus frequency. A match
with at most m missing shingles must contain one of the m + 1 rarest, which form the prefix; for an exact match, the
prefix is just the rarest shingle. Documents are joined to windows on the prefix shingles. Candidates must pass a length
filter and a position filter (the window must fit around the shingle), and are then verified word by word. A
bounded-size Bloom filter prunes the remaining corpus shingles before the join.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.llm.bloom import BloomFilter
from supplymart.llm.frames import document_key, iter_text_slices, replace_invalid_utf8
from supplymart.llm.words import ASCII_ALPHANUMERIC, NON_ASCII_BYTES, Words, split_words
from supplymart.operators.joins import skew_aware_join
from supplymart.sources.scratch import materialize

WINDOW_WORDS = 10
EXACT_CONTAINMENT = 1.0

_SHINGLE_WORDS = 4
_WORD_BYTES = ASCII_ALPHANUMERIC + NON_ASCII_BYTES
_NON_WORD_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)
_PROBES_SCHEMA = "array<struct<shingle: bigint, position: bigint, context_start: bigint, context: string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = EXACT_CONTAINMENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the hit word `spans` (0-based, end-exclusive) and `item_ids` for each row.

    `benchmark` must have `item_id` and `text`. Tokenization lowercases A-Z and splits on non-alphanumeric ASCII
    characters. A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A window
    matches an equally long run of document words that has at least `min_containment` of its four-word shingles at the
    same positions, and every word in that run counts as a hit. Use long windows and a containment below 1 to detect
    items whose names or numbers were changed.

    Null text in either input has no words. Duplicate documents and documents with a null id each get their own row.
    Item ids are deduplicated; items with a null id still produce hits. Other columns are ignored. Empty `documents`
    yields no rows, and an empty benchmark yields no hits. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    document_probes, hits = _scan_and_match(
        documents, benchmark, window_words, min_containment
    )
    return skew_aware_join(
        document_probes.select("key", "n_words"), hits, "key", "left", hot_keys=()
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = EXACT_CONTAINMENT,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, preserving all columns and duplicates."""
    _, hits = _scan_and_match(documents, benchmark, window_words, min_containment)
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return skew_aware_join(
        keyed, hits.select("key"), "key", "left_anti", hot_keys=()
    ).select("row.*")


def _scan_and_match(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_containment: float,
) -> tuple[DataFrame, DataFrame]:
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    texts = documents.select(
        document_key().alias("key"), replace_invalid_utf8(F.col("text")).alias("text")
    )
    windows = materialize(_build_windows(benchmark, window_words), "windows")
    shingle_sizes = [
        row[0]
        for row in windows.select(F.least("length", F.lit(_SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]
    prefixes = materialize(
        _build_prefix_index(windows, texts, shingle_sizes, min_containment), "prefixes"
    )
    document_probes = materialize(
        _extract_probes(
            texts, BloomFilter.of(prefixes, "shingle"), shingle_sizes, window_words
        ),
        "probes",
    )
    return document_probes, materialize(
        _aggregate_hits(_find_occurrences(document_probes, prefixes)), "hits"
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct `window` with its `length`, ordered `shingles` and the `item_ids` that contain it."""
    items = benchmark.select(
        "item_id", replace_invalid_utf8(F.col("text")).alias("text")
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                words = split_words(batch["text"][row_slice], _WORD_BYTES)
                lengths = np.minimum(np.diff(words.bounds), window_words)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    starts, _ = words.shingles(length)
                    starts = starts[lengths[words.text_of(starts)] == length]
                    shingle_size = min(length, _SHINGLE_WORDS)
                    shingle_starts, hashes = words.shingles(shingle_size)
                    shingle_indices = np.searchsorted(shingle_starts, starts)[
                        :, None
                    ] + np.arange(length - shingle_size + 1)
                    yield pa.record_batch(
                        {
                            "item_id": batch["item_id"][row_slice].take(
                                words.text_of(starts)
                            ),
                            "window": _extract_phrases(words, starts, starts + length),
                            "length": np.full(len(starts), length),
                            "shingles": pa.array(
                                list(hashes[shingle_indices].view(np.int64))
                            ),
                        }
                    )

    schema = f"{items.select('item_id').schema.toDDL()}, window string, length bigint, shingles array<bigint>"
    by_window = items.mapInArrow(extract_windows, schema).groupBy(
        "window", "length", "shingles"
    )
    return by_window.agg(F.collect_set("item_id").alias("item_ids"))


def _extract_phrases(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.array(
        [
            b" ".join(words.data[start:end].translate(_NON_WORD_TO_SPACE).split())
            for start, end in byte_ranges
        ],
        pa.string(),
    )


def _filter_shingles(
    words: Words, bloom_filter: BloomFilter, shingle_sizes: list[int]
) -> np.ndarray:
    """Return a 2 x N array of start word indices and hashes for shingles that pass the filter, in text order."""
    chunks = [np.empty((2, 0), np.int64)]
    for shingle_starts, hashes in map(words.shingles, shingle_sizes):
        passed = bloom_filter.passing(hashes)
        chunks.append(np.stack([shingle_starts[passed], hashes[passed].view(np.int64)]))
    shingles = np.hstack(chunks)
    return shingles[:, np.argsort(shingles[0], kind="stable")]


def _build_prefix_index(
    windows: DataFrame,
    texts: DataFrame,
    shingle_sizes: list[int],
    min_containment: float,
) -> DataFrame:
    """Return each prefix `shingle` with its window `offset` and `may_lack`, the number of missing shingles allowed."""
    window_shingles = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = BloomFilter.of(
        window_shingles.select("shingle").distinct(), "shingle"
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized = (
                split_words(batch["text"][row_slice], _WORD_BYTES)
                for row_slice in iter_text_slices(batch["text"])
            )
            hashes = np.concatenate(
                [
                    _filter_shingles(words, bloom_filter, shingle_sizes)[1]
                    for words in tokenized
                ]
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "uses"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, uses bigint"
    )
    frequencies = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses")), "shingles"
    )
    # The collected list is bounded by the window length. Shingles not in the corpus have a null count and sort first.
    by_rarity = F.sort_array(
        F.collect_list(F.struct("uses", "shingle", "offset"))
    ).alias("by_rarity")
    sorted_shingles = (
        skew_aware_join(window_shingles, frequencies, "shingle", "left")
        .groupBy("window")
        .agg(by_rarity)
    )
    # Use Decimal because 1 - 0.8 is less than 0.2 in floating point.
    max_missing = F.floor(
        F.size("shingles") * F.lit(1 - Decimal(str(min_containment)))
    ).cast("int")
    enriched_windows = windows.join(sorted_shingles, "window").withColumn(
        "may_lack", max_missing
    )
    prefix = F.slice("by_rarity", 1, F.col("may_lack") + 1)
    return enriched_windows.select(
        "window", "length", "may_lack", "item_ids", F.inline(prefix)
    ).filter(F.col("uses") > 0)


def _extract_probes(
    texts: DataFrame,
    bloom_filter: BloomFilter,
    shingle_sizes: list[int],
    window_words: int,
) -> DataFrame:
    """Return `key`, `n_words` and `probes`: candidate prefix shingles with the context words a window could cover."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                words = split_words(batch["text"][row_slice], _WORD_BYTES)
                shingle_starts, shingles = _filter_shingles(
                    words, bloom_filter, shingle_sizes
                )
                text_indices = words.text_of(shingle_starts)
                text_starts = words.bounds[text_indices]
                context_starts = np.maximum(
                    shingle_starts - max(window_words - _SHINGLE_WORDS, 0), text_starts
                )
                context = _extract_phrases(
                    words,
                    context_starts,
                    np.minimum(
                        shingle_starts + window_words, words.bounds[text_indices + 1]
                    ),
                )
                fields = {
                    "shingle": shingles,
                    "position": shingle_starts - text_starts,
                    "context_start": context_starts - text_starts,
                }
                probes = pa.record_batch(
                    fields | {"context": context}
                ).to_struct_array()
                probes_by_text = pa.ListArray.from_arrays(
                    np.searchsorted(shingle_starts, words.bounds), probes
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"][row_slice],
                        "n_words": np.diff(words.bounds),
                        "probes": probes_by_text,
                    }
                )

    return texts.mapInArrow(
        build_probes,
        f"key {dict(texts.dtypes)['key']}, n_words bigint, probes {_PROBES_SCHEMA}",
    )


def _find_occurrences(document_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return `key`, `start`, `length` and `item_ids` for each window occurrence, once per matching prefix shingle."""
    candidates = skew_aware_join(
        document_probes.select("key", "n_words", F.inline("probes")),
        prefixes,
        "shingle",
    )
    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("n_words") >= F.col("length")
    is_in_bounds = (start >= F.col("context_start")) & (
        start + F.col("length") <= F.col("n_words")
    )
    start_in_context = (start - F.col("context_start") + 1).cast("int")
    candidate_words = F.slice(
        F.split("context", " "), start_in_context, F.col("length").cast("int")
    )
    is_contained = _count_missing_shingles(
        candidate_words, F.split("window", " "), F.col("length")
    ) <= F.col("may_lack")
    verified = candidates.filter(F.when(is_long_enough & is_in_bounds, is_contained))
    return verified.select("key", start.alias("start"), "length", "item_ids")


def _count_missing_shingles(
    actual_words: Column, expected_words: Column, length: Column
) -> Column:
    """Count the shingles that differ between two arrays of `length` words, by tracking runs of matching words."""
    shingle_size = F.least(length, F.lit(_SHINGLE_WORDS))

    def count_matches(acc: Column, is_equal: Column) -> Column:
        run_length = F.when(is_equal, acc["run"] + 1).otherwise(0)
        return F.struct(
            run_length.alias("run"),
            (acc["held"] + (run_length >= shingle_size).cast("int")).alias("held"),
        )

    initial_state = F.struct(F.lit(0).alias("run"), F.lit(0).alias("held"))
    word_matches = F.zip_with(
        actual_words, expected_words, lambda actual, expected: actual == expected
    )
    return (
        length
        - shingle_size
        + 1
        - F.aggregate(word_matches, initial_state, count_matches)["held"]
    )


def _aggregate_hits(occurrences: DataFrame) -> DataFrame:
    """Return one row per contaminated document. Collected arrays are bounded by its length and the benchmark size."""
    aggregated = occurrences.groupBy("key").agg(
        _union_arrays(F.sequence("start", F.col("start") + F.col("length") - 1)).alias(
            "hit"
        ),
        _union_arrays(F.col("item_ids")).alias("item_ids"),
    )
    first_positions = F.filter(
        "hit", lambda position, i: ~F.get("hit", i - 1).eqNullSafe(position - 1)
    )
    last_positions = F.filter(
        "hit", lambda position, i: ~F.get("hit", i + 1).eqNullSafe(position + 1)
    )
    spans = F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return aggregated.select(
        "key",
        F.size("hit").cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

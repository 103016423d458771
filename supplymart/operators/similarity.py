"""Exact similarity join on edit distance.

Blocking uses the pigeonhole argument of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): if a string is split into
k + 2 segments, k edits leave at least two of them intact, each shifted by at most the number of preceding edits. Two
strings that share those segments are still within k edits once the segments are removed, so an oversized block is
split by applying the same filter to the remaining characters.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.operators.blocking import (
    BLOCK,
    CROWDED_BLOCK,
    DIVISIBLE,
    candidate_pairs,
)

# The indices of the two intact segments, the shift of each, and the probe length minus the text length.
Alignment = tuple[int, int, int, int, int]
_ALIGNMENT_COLUMNS = ("_first", "_second", "_first_shift", "_second_shift", "_growth")


def edit_distance_join(
    probes: DataFrame,
    texts: DataFrame,
    probe_col: str,
    text_col: str,
    max_distance: int,
    split_threshold: int = CROWDED_BLOCK,
) -> DataFrame:
    """Return distinct row pairs whose `probe_col` and `text_col` are within `max_distance` edits, with `distance`."""
    num_segments = max_distance + 2
    alignments = _enumerate_alignments(num_segments, max_distance)
    unshifted_alignments = [
        alignment for alignment in alignments if not any(alignment[2:])
    ]

    def split_text_blocks(df: DataFrame) -> DataFrame:
        blocked_df = _explode_block_keys(
            df, "_text_rest", num_segments, unshifted_alignments
        )
        return blocked_df.withColumn(DIVISIBLE, F.length("_text_rest") >= num_segments)

    def split_probe_blocks(df: DataFrame) -> DataFrame:
        return _explode_block_keys(df, "_probe_rest", num_segments, alignments)

    texts = texts.withColumn("_text_rest", F.col(text_col))
    probes = probes.withColumn("_probe_rest", F.col(probe_col))
    return (
        candidate_pairs(
            texts, probes, split_text_blocks, split_probe_blocks, split_threshold
        )
        .drop("_text_rest", "_probe_rest")
        .withColumn("distance", F.levenshtein(probe_col, text_col, max_distance))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _enumerate_alignments(num_segments: int, max_edits: int) -> list[Alignment]:
    """List every alignment of two intact segments in a probe that is within `max_edits` of the text."""
    shifts = range(-max_edits, max_edits + 1)
    return [
        (first, second, before, before + between, before + between + after)
        for first, second in combinations(range(num_segments), 2)
        for before, between, after in product(shifts, repeat=3)
        if abs(before) + abs(between) + abs(after) <= max_edits
        # Insertions and deletions can only occur in a segment that is not intact.
        and (first > 0 or not before)
        and (second > first + 1 or not between)
        and (second < num_segments - 1 or not after)
    ]


def _explode_block_keys(
    df: DataFrame, column: str, num_segments: int, alignments: list[Alignment]
) -> DataFrame:
    """Explode to one row per alignment, moving its two segments from `column` into the block key."""
    value = F.col(column)
    text_length = F.length(value) - F.col("_growth")

    def segment_offset(segment_index: Column, shift_col: str) -> Column:
        return F.floor(text_length * segment_index / num_segments).cast("int") + F.col(
            shift_col
        )

    def substring(start: Column, end: Column) -> Column:
        return F.substring(value, start + 1, end - start)

    first, second = F.col("_first"), F.col("_second")
    start, end = F.lit(0), F.length(value)
    start1 = segment_offset(first, "_first_shift")
    end1 = segment_offset(first + 1, "_first_shift")
    start2 = segment_offset(second, "_second_shift")
    end2 = segment_offset(second + 1, "_second_shift")
    alignment_array = F.expr(
        f"array({', '.join(f'struct{alignment}' for alignment in alignments)})"
    )
    return (
        df.select("*", F.inline(alignment_array).alias(*_ALIGNMENT_COLUMNS))
        .filter(
            (text_length >= 0) & (start <= start1) & (end1 <= start2) & (end2 <= end)
        )
        .withColumns(
            {
                BLOCK: F.xxhash64(
                    BLOCK,
                    text_length,
                    first,
                    second,
                    substring(start1, end1),
                    substring(start2, end2),
                ),
                column: F.concat(
                    substring(start, start1),
                    substring(end1, start2),
                    substring(end2, end),
                ),
            }
        )
        .drop(*_ALIGNMENT_COLUMNS)
    )

"""Bin packing of document chunks into training sequences, without splitting the chunks further.

Chunks of equal length are interchangeable, so the packing is planned on the length histogram, which has at most
`capacity` entries for any corpus. The corpus is thus packed globally, avoiding an underfilled sequence per shard.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.llm.tokens import Vocabulary, tokenize_and_chunk
from supplymart.sources.literals import create_literal_df
from supplymart.sources.scratch import materialize

SEQUENCE_TOKENS = 4096


class Placement(NamedTuple):
    """Assignment of `pieces` equal-length chunks from `first_rank` on, `each` per sequence from `first_sequence` on."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and chunk the documents, then `pack` the chunks. See `tokenize_and_chunk` for edge cases."""
    return pack(tokenize_and_chunk(documents, vocabulary, capacity), capacity)


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows contiguously by `length`, adding a 0-based `sequence_id` and an `offset` within that sequence.

    A sequence holds at most two chunks longer than a third of the capacity. Longest first, each of these is paired with
    the longest remaining one that fits. The smaller chunks are then placed using best-fit decreasing.

    Duplicate rows are each placed once, and chunks of equal length are ordered by a hash of the row, so the result does
    not depend on partitioning. Empty input gives an empty result. Existing `sequence_id` and `offset` columns are
    replaced, and all others are preserved. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    hashed = materialize(
        chunks.select(
            "length", F.xxhash64("*").alias("turn"), F.struct("*").alias("row")
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(hashed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    schema = ", ".join(f"{field} bigint" for field in Placement._fields)
    plan = create_literal_df(spark, plan_packing(counts, capacity), schema)
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = (
        _with_ranks(hashed)
        .join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("pieces")))
    )
    return assigned.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("each"))
        ).alias("sequence_id"),
        (F.col("first_offset") + relative_rank % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with the concatenated `ids` and the `doc_ids` and `offsets` of its chunks."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a packing plan from a histogram of chunk lengths.

    Sequences with equal contents are handled as one run. Each length splits off only a few runs, and a run's free space
    at least halves whenever it is filled, so there are O(capacity * log(capacity)) placements regardless of the counts.
    """
    packer = _HistogramPacker(counts, capacity)
    packer.match_large(sorted(length for length in counts if 3 * length > capacity))
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        packer.fit_best(length)
    return packer.placements


class _HistogramPacker:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = dict(counts)
        self._capacity = capacity
        self._opened = 0
        # Runs of sequences as (free space, first sequence id, number of sequences), sorted by ascending free space.
        self._runs: list[tuple[int, int, int]] = []

    def match_large(self, lengths: list[int]) -> None:
        while lengths:
            longest = lengths[-1]
            num_candidates = bisect_right(lengths, self._capacity - longest)
            if num_candidates == len(lengths) and self._left[longest] == 1:
                num_candidates -= 1
            pattern = (
                [longest, lengths[num_candidates - 1]] if num_candidates else [longest]
            )
            num_sequences = min(
                self._left[length] // pattern.count(length) for length in pattern
            )
            first_sequence = self._open(num_sequences)
            free_space = self._capacity
            for length in pattern:
                free_space = self._place(
                    length, 1, first_sequence, num_sequences, free_space
                )
                if not self._left[length]:
                    lengths.remove(length)
            insort(self._runs, (free_space, first_sequence, num_sequences))

    def fit_best(self, length: int) -> None:
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                free_space, first_sequence, num_sequences = self._runs.pop(
                    best_fit_index
                )
            else:
                num_sequences = -(-remaining // (self._capacity // length))
                free_space = self._capacity
                first_sequence = self._open(num_sequences)
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                self._runs,
                (
                    self._place(
                        length, per_sequence, first_sequence, num_filled, free_space
                    ),
                    first_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(
                    self._runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )

    def _open(self, num_sequences: int) -> int:
        self._opened += num_sequences
        return self._opened - num_sequences

    def _place(
        self,
        length: int,
        per_sequence: int,
        first_sequence: int,
        num_sequences: int,
        free_space: int,
    ) -> int:
        """Place `per_sequence` chunks in every sequence of a run, and return the free space left in each."""
        rank = self._counts[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                per_sequence * num_sequences,
                first_sequence,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._left[length] -= per_sequence * num_sequences
        return free_space - per_sequence * length


def _with_ranks(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0 by row hash (`turn`), in hash ranges to avoid skew on common lengths."""
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = chunks.withColumn(
        "range", F.shiftright("turn", 64 - num_partitions.bit_length())
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("range")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "range")
        .count()
        .select("length", "range", preceding_count.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "range").orderBy("turn")) - 1
    )
    ranked = bucketed.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "range"]
    )
    return ranked.select(
        "length", (F.col("before") + F.col("within")).alias("rank"), "row"
    )

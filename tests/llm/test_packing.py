"""Test token chunking against direct tokenizer output, and sequence packing against a sequential reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from supplymart.llm import queries
from supplymart.llm.corpus import get_training_vocabulary
from supplymart.llm.packing import (
    assemble_sequences,
    pack,
    pack_documents,
    plan_packing,
)
from supplymart.llm.tokens import ID_TYPE, Vocabulary, tokenize_and_chunk
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    table,
)


def reference_token_chunks(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, ID_TYPE
            ).tobytes()


def reference_sequence_lengths(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if sequence_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequence_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            sequence_length
            for sequence_length in sequence_lengths
            if sequence_length + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements, capacity):
    """Return sorted sequence lengths from (sequence_id, offset, length) tuples, asserting no gaps and zero-based IDs."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda max_length: st.tuples(
            st.just(max_length), st.lists(st.integers(1, max_length), max_size=80)
        )
    )
)
def test_histogram_packing_matches_sequential_packing(case):
    capacity, lengths = case
    plan = plan_packing(Counter(lengths), capacity)
    placements = [
        (
            entry.first_sequence + i // entry.each,
            entry.first_offset + i % entry.each * entry.length,
            entry.length,
        )
        for entry in plan
        for i in range(entry.pieces)
    ]
    assert get_sequence_lengths(placements, capacity) == reference_sequence_lengths(
        lengths, capacity
    )
    ranks = sorted(
        (entry.length, entry.first_rank + i)
        for entry in plan
        for i in range(entry.pieces)
    )
    assert ranks == [
        (length, rank)
        for length, count in sorted(Counter(lengths).items())
        for rank in range(count)
    ]


def test_packing_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randint(1, 10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 50_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = random.Random(2)
    fragments = [
        *"aBJWzé'.,;:!?-1 \t\n  \x1c\x85İΣ漢😀̌̊́",
        "'s",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(500)
    ] + [generate_text(1, 3000).title()]
    vocabulary = Vocabulary.load(name, end_id=1, word_wise=name.startswith("word"))
    expected = list(reference_token_chunks(enumerate(texts), vocabulary, 16))
    assert_rows(tokenize_and_chunk(documents(spark, texts), vocabulary, 16), expected)


def test_splits_only_documents_exceeding_capacity(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, ["a a a", "a a a a"]), get_training_vocabulary(), 4
    )
    assert collect_sorted_rows(chunks_df, "doc_id", "piece", "start", "length") == [
        (0, 0, 0, 4),
        (1, 0, 0, 4),
        (1, 1, 4, 1),
    ]


def test_corpus_packing_is_lossless_and_near_optimal(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_token_chunks(
            rows, get_training_vocabulary(), 4096
        )
    ]
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = get_sequence_lengths(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 4096
    )
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2


def test_packing_with_tied_lengths_is_independent_of_partitioning(spark, configure):
    chunks_df = make_df(
        spark,
        "doc_id int, length int, offset string",
        [(n, n % 9 // 4 * 5 + 2, "x") for n in range(500)],
    )
    expected = collect_sorted_rows(pack(chunks_df, 20))
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_sorted_rows(pack(chunks_df.repartition(5), 20)) == expected


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 20"):
        pack(make_df(spark, "length int", [(length,)]), 20)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    packed_df = pack_documents(odd_documents(spark), get_training_vocabulary())
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(sequence.ids, ID_TYPE), sequence.offsets[1:])
        actual += zip(sequence.doc_ids, (chunk.tobytes() for chunk in chunks))
    expected = reference_token_chunks(
        (row[:2] for row in EDGE_CASE_ROWS), get_training_vocabulary(), 4096
    )
    assert Counter(actual) == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(no_documents(spark), get_training_vocabulary()).collect() == []
    )

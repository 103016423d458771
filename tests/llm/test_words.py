"""Test vectorized word splitting and n-gram extraction against plain Python string operations."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from supplymart.llm.frames import iter_text_slices
from supplymart.llm.words import (
    ASCII_ALPHANUMERIC,
    NON_ASCII_BYTES,
    character_ngrams,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("aaab1É漢 .\0", max_size=40), min_size=1, max_size=5
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS, st.integers(1, 3))
@example(
    ["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc"], 1
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    tokenized_texts = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode()) for text in texts
    ]
    expected = [
        tuple(words[start : start + size])
        for words in tokenized_texts
        for start in range(len(words) - size + 1)
    ]
    words = split_words(
        pa.array(texts, pa.string()), ASCII_ALPHANUMERIC + NON_ASCII_BYTES
    )
    start_indices, hashes = words.shingles(size)
    assert [
        words.spelled(word_index, word_index + size) for word_index in start_indices
    ] == expected
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@hypothesis_settings
@given(TEXTS)
@example(["abc de " * 80_000])
def test_character_ngram_counts_match_padded_word_reference(texts):
    expected = Counter(
        (text_index, f" {word} "[start : start + size])
        for text_index, text in enumerate(texts)
        for word in re.findall(r"\w+", (text or "").lower())
        for size in (1, 2, 4)
        for start in range(len(word) + 3 - size)
        if f" {word} "[start : start + size] != " "
    )
    batches = character_ngrams(pa.array(texts, pa.string()), (1, 2, 4), 32)
    actual = Counter(pair for batch in batches for pair in zip(*batch))
    assert sorted((text, count) for (text, _), count in actual.items()) == sorted(
        (text, count) for (text, _), count in expected.items()
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 3000))
def test_slices_cover_every_text_once(texts, slice_bytes):
    assert [
        text
        for row_slice in iter_text_slices(pa.array(texts, pa.string()), slice_bytes)
        for text in texts[row_slice]
    ] == texts

"""Extract words, word shingles and character n-grams from texts as flat NumPy arrays. Null texts count as empty."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplymart.llm.frames import to_utf8_bytes

ASCII_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
ASCII_PUNCTUATION = string.punctuation.encode()
NON_ASCII_BYTES = bytes(range(0x80, 0x100))

# Odd 64-bit and 32-bit golden ratio constants for multiplicative hashing; they spread a value across all bits.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that every output bit depends on all input bits."""
    for _ in range(2):
        values = values * _HASH_MULTIPLIER_64
        values ^= values >> np.uint64(32)
    return values


@dataclass(frozen=True)
class Words:
    """The word spans of a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte offset `offsets[t]` and word index `bounds[t]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def spelled(self, start_idx: int, end_idx: int) -> tuple[bytes, ...]:
        """Return the words from `start_idx` (inclusive) to `end_idx` (exclusive) as bytes."""
        spans = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
        )
        return tuple(self.data[start:stop] for start, stop in spans)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: its length plus a position-dependent hash of each 8-byte chunk."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & masks[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)

        extra_chunks = (lengths - 1) // 8
        word_idx = np.repeat(np.arange(len(lengths)), extra_chunks)
        offsets = 8 * (
            np.arange(len(word_idx))
            - (np.cumsum(extra_chunks) - extra_chunks)[word_idx]
            + 1
        )
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & masks[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(chunks + offsets.astype(np.uint64) * _HASH_MULTIPLIER_64),
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of each shingle of `size` words. Shingles never span texts."""
        word_hashes = self.hashes()
        count = max(len(word_hashes) - size + 1, 0)
        hashes = word_hashes[:count]
        for offset in range(1, size):
            hashes = hashes * _HASH_MULTIPLIER_64 + word_hashes[offset : offset + count]
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[:count]
        start_indices = np.flatnonzero(np.arange(size, size + count) <= text_ends)
        return start_indices, mix64(hashes[start_indices])


def split_words(texts: pa.Array, *alphabets: bytes, lower: bool = True) -> Words:
    """Split texts into words, each a maximal run of bytes from a single alphabet. `lower` lowercases ASCII only."""
    encoded = to_utf8_bytes(texts)
    data = b"".join(encoded).lower() if lower else b"".join(encoded)
    offsets = np.cumsum([0, *map(len, encoded)])
    byte_to_alphabet = np.zeros(256, np.uint8)
    for alphabet_id, alphabet in enumerate(alphabets, 1):
        byte_to_alphabet[list(alphabet)] = alphabet_id
    alphabet_ids = np.frombuffer(data.translate(byte_to_alphabet.tobytes()), np.uint8)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = alphabet_ids[1:] != alphabet_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(alphabet_ids[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        data,
        starts,
        boundaries[word_runs + 1],
        offsets,
        np.searchsorted(starts, offsets),
    )


def character_ngrams(
    texts: pa.Array, sizes: Sequence[int], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the text index and hash bucket (below 2 ** `hash_bits`) of every within-word n-gram.

    Texts are lowercased and split on non-alphanumeric ASCII characters. Each word is padded with a space on both sides
    to distinguish prefixes and suffixes from interior n-grams. Long inputs are yielded in multiple chunks.
    """
    delimiters = bytes(sorted(set(range(0x80)) - set(ASCII_ALPHANUMERIC)))
    to_spaces = bytes.maketrans(delimiters, b" " * len(delimiters))
    padded = [
        f" {text.translate(to_spaces).decode()} "
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), list(map(len, padded))
    )

    for start in range(0, len(code_points), 2**18):
        chunk = code_points[start : start + 2**18 + max(sizes) - 1]
        in_word = chunk != _SPACE
        hashes = np.zeros(len(chunk), np.uint32)
        is_valid = np.ones(len(chunk), bool)
        for size in range(1, min(max(sizes), len(chunk)) + 1):
            count = min(len(chunk) - size + 1, 2**18)
            hashes = (hashes[:count] + chunk[size - 1 :][:count]) * _HASH_MULTIPLIER_32
            hashes ^= hashes >> np.uint32(15)
            if size > 2:
                is_valid = is_valid[:count] & in_word[size - 2 :][:count]
            if size in sizes:
                valid_idx = np.flatnonzero(
                    is_valid
                    if size > 2
                    else in_word[:count] | in_word[size - 1 :][:count]
                )
                yield text_indices[start:][valid_idx], hashes[valid_idx] >> np.uint32(
                    32 - hash_bits
                )

"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import functools
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplymart.llm.frames import iter_text_slices, replace_invalid_utf8

ID_TYPE = np.dtype("<u4")

_BYTES_PER_DICTIONARY = 36 * 2**20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialized `tokenizers` tokenizer and its end-of-document token id.

    Set `word_wise` only if the tokenizer lowercases, drops whitespace, and always splits at whitespace and between a
    letter and following sentence punctuation. A text's token ids are then the concatenation of its words' ids, so
    each distinct word in a batch is encoded only once.
    """

    definition: str
    end_id: int
    word_wise: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, word_wise: bool = False, folder: str | None = None
    ) -> "Vocabulary":
        """Load the tokenizer file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
            word_wise,
        )


def tokenize_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each full text, append the end token, and split the result into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (packed little-endian uint32). A null or empty text yields one chunk containing only the end token. Each row is a
    separate document, even if its `doc_id` is null or duplicated, and `doc_id` keeps its type. Invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored, and empty input yields empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    eos = np.array([vocabulary.end_id], ID_TYPE).tobytes()
    bytes_per_chunk = capacity * ID_TYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer)
            if vocabulary.word_wise
            else functools.partial(_encode_full_texts, tokenizer)
        )
        for batch in _rebatch(batches):
            row_offset = 0
            for encoded in encode(batch["text"].fill_null("")):
                yield split_into_chunks(batch["doc_id"][row_offset:], encoded)
                row_offset += len(encoded)
        # Python workers are reused across tasks and would otherwise retain the memory allocated for the dictionaries.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def split_into_chunks(doc_ids: pa.Array, encoded: pa.Array) -> pa.RecordBatch:
        chunks = [
            (row, piece, ids[start : start + bytes_per_chunk])
            for row, ids in enumerate(
                text_ids + eos for text_ids in encoded.to_pylist()
            )
            for piece, start in enumerate(range(0, len(ids), bytes_per_chunk))
        ]
        rows, pieces, ids = map(list, zip(*chunks))
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(rows),
                "piece": pa.array(pieces, pa.int32()),
                "ids": ids,
            }
        )

    texts = documents.select("doc_id", replace_invalid_utf8(F.col("text"))).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {dict(texts.dtypes)['doc_id']}, piece int, ids binary",
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resize batches to about _BYTES_PER_DICTIONARY bytes. Larger batches gain more from word deduplication."""
    buffer = []
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        buffer.append(batch_slice)
        if sum(buffered.nbytes for buffered in buffer) >= _BYTES_PER_DICTIONARY:
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
    if buffer:
        combined, buffer = pa.concat_batches(buffer), []
        yield combined


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[pa.Array]:
    for rows in iter_text_slices(texts):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        yield pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        )


class _WordEncoder:
    """Encodes texts word by word, deduplicating before and after lowercasing and splitting off punctuation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # The tokenizer matches special tokens and composes combining marks before it lowercases.
        special_tokens = (
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._case_matters = "|".join([r"\p{M}", *special_tokens])
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            for token, token_id in tokenizer.get_vocab().items():
                self._ends_word[token_id] = token.endswith(suffix)

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        return _encode_by_distinct_words(texts, self._encode_written)

    def _encode_written(self, words: pa.Array) -> pa.Array:
        cleaned = pc.replace_substring_regex(
            pc.ascii_lower(words), "([a-z])([.,;:!?])", r"\1 \2"
        )
        cleaned = pc.if_else(
            pc.match_substring_regex(words, self._case_matters, ignore_case=True),
            words,
            cleaned,
        )
        return pa.concat_arrays(
            list(_encode_by_distinct_words(cleaned, self._encode_bare))
        )

    def _encode_bare(self, words: pa.Array) -> pa.Array:
        order = pc.array_sort_indices(pc.utf8_is_alpha(words)).to_numpy()
        batches = (
            words.take(order[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        return pa.concat_arrays(list(map(self._encode_some, batches))).take(
            np.argsort(order)
        )

    def _encode_some(self, words: pa.Array) -> pa.Array:
        """Encode the words as one joined string, which is twice as fast as encoding them separately.

        The fast path needs exactly one end-of-word token per word; otherwise a pretokenized pass finds the boundaries.
        """
        word_list = words.to_pylist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(word_list)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if (
            len(word_ends) != len(words)
            or not "".join(word_list).isalpha()
            or "" in word_list
        ):
            pretokenized = self._tokenizer.encode(
                word_list, is_pretokenized=True, add_special_tokens=False
            )
            word_ends = np.searchsorted(
                pretokenized.word_ids, np.arange(len(words)), side="right"
            )
        offsets = np.append(0, word_ends * ID_TYPE.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Encode each distinct word once, then yield the token ids of each text, one slice of texts at a time."""
    words = pc.ascii_split_whitespace(texts)
    word_offsets = words.offsets.to_numpy()
    words = words.flatten().dictionary_encode()
    ids = encode(words.dictionary)
    for rows in iter_text_slices(texts):
        offsets = word_offsets[rows.start : rows.stop + 1]
        ids_by_word = pa.ListArray.from_arrays(
            offsets - offsets[0], ids.take(words.indices[offsets[0] : offsets[-1]])
        )
        yield pc.binary_join(ids_by_word, b"")

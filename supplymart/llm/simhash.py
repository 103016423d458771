"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from supplymart.llm.frames import document_key, map_texts, to_utf8_bytes
from supplymart.llm.hamming import TILE_SIZE, find_hamming_components
from supplymart.operators.joins import skew_aware_join
from supplymart.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

_CHUNK_SHINGLES = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a bigint: the bits set in more than half of the word shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text with fewer
    than `shingle_words` words is a single shingle. The fingerprint is zero if the text is null or has no words.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(text_bytes, shingle_words)
                    for text_bytes in to_utf8_bytes(texts)
                ),
                np.int64,
            )
        )

    return map_texts(fingerprint_batch, "bigint", text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `radius` are linked, and `component_id` is the smallest id in the connected
    component. Null and empty texts form one group. Duplicate rows are preserved. A row with a null id is grouped like
    any other, and a group with only null ids has a null `component_id`. Other columns are ignored. Empty input gives an
    empty result.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    component_id = F.coalesce("first", "key")["doc_id"].alias("component_id")
    return _with_canonical_key(fingerprints, radius, tile_size).select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, choosing the smallest id. All columns are kept."""
    grouped = _with_canonical_key(
        _compute_fingerprints(documents, shingle_words), radius, tile_size
    )
    duplicate_keys = (
        grouped.filter(F.col("key") != F.col("first")).select("key").distinct()
    )
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["key"])
        .join(materialize(duplicate_keys, "copies"), "key", "left_anti")
        .select("row.*")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint(F.col("text"), shingle_words)
    return materialize(
        documents.select(document_key().alias("key"), simhash.alias("fingerprint")),
        "fingerprints",
    )


def _with_canonical_key(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Add `first`, the key of the group's canonical document, or null for a single-row group.

    Fingerprints are deduplicated first, so exact duplicates add no comparison cost.
    """
    distinct = fingerprints.groupBy("fingerprint").agg(
        _min_key("key").alias("first"), F.count("*").alias("rows")
    )
    distinct = materialize(distinct, "distinct")
    with_root = distinct.join(
        find_hamming_components(distinct.select("fingerprint"), radius, tile_size),
        "fingerprint",
        "left",
    )
    members = materialize(
        with_root.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    groups = members.groupBy("root").agg(
        _min_key("first").alias("first"), F.sum("rows").alias("rows")
    )
    groups = materialize(groups.filter(F.col("rows") > 1).drop("rows"), "groups")
    canonical_keys = skew_aware_join(
        members.select("fingerprint", "root"), groups, "root"
    ).drop("root")
    return skew_aware_join(fingerprints, canonical_keys, "fingerprint", "left")


def _min_key(key: str) -> Column:
    """Return the minimum key, ordering null ids last."""
    return F.min(F.struct(F.col(key)["doc_id"].isNull(), F.col(key).alias("key")))[
        "key"
    ]

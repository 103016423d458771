"""Test SimHash fingerprints against a reference implementation, and grouping against all-pairs comparison."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from supplymart.llm import queries
from supplymart.llm.hamming import find_hamming_components, build_tile_pairs
from supplymart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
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

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    """Map each key to the smallest key in its connected component, linking fingerprints within the Hamming radius."""
    roots = {}
    for start in sorted(fingerprints):
        stack = [] if start in roots else [start]
        while stack:
            roots[node := stack.pop()] = start
            neighbours = (
                other
                for other in fingerprints
                if ((fingerprints[node] ^ fingerprints[other]) % 2**64).bit_count()
                <= radius
            )
            stack += [
                other
                for other in neighbours
                if other not in roots and other not in stack
            ]
    return roots


def make_fingerprint_chains(count):
    """Generate chains in which each fingerprint differs from the previous one by a few bits."""
    rng, fingerprints = random.Random(1), []
    for step in range(count):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice((1, 1, 2, 2, 2, 3, 4)))
        )
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if step % 40 else rng.getrandbits(64)
        )
    return {value - 2**63 for value in fingerprints}


@pytest.mark.parametrize(
    ("radius", "tile_size", "links_per_task"),
    [(2, 2048, 10**6), (2, 2, 100), (3, 16, 10**6)],
)
def test_tiling_preserves_connected_components(
    spark, radius, tile_size, links_per_task
):
    dense_cluster = {(1 << i) | (1 << j) for i in range(12) for j in range(i)}
    fingerprints = (
        make_fingerprint_chains(500) | dense_cluster | {0, -1, -(2**63), 2**63 - 1}
    )
    components_df = find_hamming_components(
        make_df(spark, "fingerprint bigint", list(zip(fingerprints))),
        radius,
        tile_size,
        links_per_task,
    )
    expected = reference_connected_components(
        dict(zip(fingerprints, fingerprints)), radius
    )
    assert_rows(
        components_df,
        [(value, root) for value, root in expected.items() if value != root],
    )


def test_comparison_count_grows_subquadratically(spark):
    def count_comparisons(num_fingerprints):
        tile_pairs_df = build_tile_pairs(
            spark.range(num_fingerprints).select(F.xxhash64("id").alias("fingerprint")),
            2,
            tile_size=64,
        )
        return tile_pairs_df.agg(F.sum(F.size("ours") * F.size("theirs"))).first()[0]

    assert count_comparisons(60_000) < 0.01 * 60_000**2
    assert count_comparisons(60_000) < 0.15 * 30**2 * count_comparisons(2000)


def test_corpus_groups_match_brute_force(spark, tiny_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in table(tiny_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in reference_connected_components(fingerprints, 2).items()
    ]
    assert_rows(queries.simhash_groups(spark, tiny_dir), expected)


def test_fingerprints_match_reference_for_extreme_lengths_and_bit_ties(spark):
    texts = [
        "One",
        "one  TWO",
        "a b c d",
        "É\x1cé x",
        "a b c " * 30_000,
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    actual = (
        documents(spark, texts).select("doc_id", fingerprint(F.col("text"))).collect()
    )
    assert [value % 2**64 for _, value in sorted(actual)] == list(
        map(plain_fingerprint, texts)
    )


def test_removes_exact_and_near_duplicates(spark, no_broadcast):
    text = generate_text(1, 20_000)
    texts = [
        generate_text(2, 50),
        f"{text} added",
        text,
        text.upper(),
        *["a common copy"] * 300,
        generate_text(3, 50),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [(0,), (1,), (304,), (4,)]


def test_handles_edge_case_rows(spark):
    edge_case_df = odd_documents(spark)
    assert_rows(
        find_near_duplicate_groups(edge_case_df).drop("fingerprint"),
        [
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 4),
            (5, 5),
            (5, 5),
            (5, 5),
            (None, None),
            (None, None),
            (6, 6),
            (7, 7),
        ],
    )
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.dtypes == edge_case_df.dtypes
    assert_rows(
        deduplicated_df,
        [
            tuple(row)
            for index, row in enumerate(edge_case_df.collect())
            if index not in (1, 2, 5)
        ],
    )


def test_deduplication_prefers_non_null_doc_id(spark):
    duplicates_df = make_df(
        spark, "doc_id bigint, text string", [(None, "same"), (8, "same")]
    )
    assert_rows(
        find_near_duplicate_groups(duplicates_df).drop("fingerprint"),
        [(None, 8), (8, 8)],
    )
    assert_rows(drop_near_duplicates(duplicates_df), [(8, "same")])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(no_documents(spark)).collect() == []

"""Test benchmark decontamination against a brute-force sliding-window search."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplymart.llm import bloom, queries
from supplymart.llm.bloom import BloomFilter
from supplymart.llm.decontamination import drop_contaminated, find_contamination
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    run_duckdb_query,
)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", list(items))


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_ngram_matches(text, items, window_size):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        length = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("size", "filter_bits"), [(10, bloom.MAX_BITS), (6, 64), (2, bloom.MAX_BITS)]
)
def test_finds_dense_overlaps_even_with_saturated_bloom_filter(
    spark, monkeypatch, no_broadcast, size, filter_bits
):
    monkeypatch.setattr(bloom, "MAX_BITS", filter_bits)
    rng = random.Random(size)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "bé"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        *(make_random_text(num_words) for num_words in (0, 7, 8, 9, 10, 11, 30, 30)),
        "Rare",
        "x9 a",
        "É É É",
    ]
    texts = [make_random_text(rng.randint(0, 60)) for _ in range(150)] + [
        "rare",
        "so RARE x9.a",
        "é é é",
        "É É É É",
        "x9",
    ]
    for row in find_contamination(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items)), size
    ).collect():
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert (
            row.n_words,
            matched_positions,
            row.item_ids,
        ) == brute_force_ngram_matches(texts[row.doc_id], items, size)
        assert row.n_hit == len(matched_positions)


def brute_force_containment_matches(text, items, window_size, min_containment):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        length = min(window_size, len(item_words))
        shingle_size = min(length, 4)
        for doc_start, item_start in product(
            range(len(words) - length + 1), range(len(item_words) - length + 1)
        ):
            shingle_matches = [
                words[doc_start + i :][:shingle_size]
                == item_words[item_start + i :][:shingle_size]
                for i in range(length - shingle_size + 1)
            ]
            if sum(shingle_matches) / len(shingle_matches) >= min_containment:
                matched_positions.update(range(doc_start, doc_start + length))
                matched_item_ids.add(item_id)
    return sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(("size", "containment"), [(100, 0.8), (12, 0.5), (8, 0.01)])
def test_finds_fuzzy_matches_at_or_above_containment_threshold(
    spark, size, containment
):
    rng = random.Random(size)
    # Substituting one word in a 23-word item leaves exactly 16 of its 20 shingles intact.
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate((3, 9, 23, 23, 40))
    ] + [generate_text(5, 20, "a")]

    def substitute_words(item):
        return " ".join(
            "other" if rng.random() < 0.07 else word for word in item.split()
        )

    texts = [
        f"{generate_text(100 + n, n % 4)} {substitute_words(rng.choice(items))} {generate_text(200 + n, n % 3)}"
        for n in range(90)
    ]
    rows = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        size,
        containment,
    ).collect()
    actual = [
        ([position for span in row.spans for position in range(*span)], row.item_ids)
        for row in sorted(rows)
    ]
    assert actual == [
        brute_force_containment_matches(text, items, size, containment)
        for text in texts
    ]
    assert actual != [
        brute_force_containment_matches(text, items, size, 1) for text in texts
    ]


def test_contamination_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(queries.BENCHMARK_CONTAMINATION_SQL, sample_dir)
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, ["a b c d e", "f g h i j", "a b c d e f g h i"]
    ).coalesce(1)
    assert (
        drop_contaminated(
            docs_df, make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
        ).count()
        == 3
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(EDGE_CASE_ROWS[-2][1].split()[-12:])
    items = [
        (1, "very same"),
        (1, "very same"),
        (1, "same row"),
        (None, "without an"),
        (2, None),
        (3, suffix),
    ]
    edge_case_df = odd_documents(spark)
    items = make_benchmark_df(spark, items).withColumn("window", F.lit("own"))
    contamination_df = find_contamination(edge_case_df, items)
    assert_rows(
        contamination_df.select("doc_id", "n_words"),
        [(row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS],
    )
    assert_rows(
        contamination_df.filter("n_hit > 0").select("doc_id", "spans", "item_ids"),
        [
            (5, [(2, 5)], [1]),
            (5, [(2, 5)], [1]),
            (None, [(2, 4)], []),
            (6, [(149_988, 150_000)], [3]),
        ],
    )
    clean_rows = [
        tuple(row)
        for index, row in enumerate(edge_case_df.collect())
        if index not in (4, 5, 7, 9)
    ]
    assert_rows(drop_contaminated(edge_case_df, items), clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert collect_sorted_rows(
        find_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, []))
    ) == [(0, 2, 0, [], [])]
    assert (
        find_contamination(
            no_documents(spark), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    members_df = make_df(spark, "hash bigint", list(zip(hashes[:2000].view(np.int64))))
    positive_indices = BloomFilter.of(members_df, "hash").passing(hashes)
    assert (
        positive_indices[:2000].tolist() == list(range(2000))
        and len(positive_indices) < 2030
    )

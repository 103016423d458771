"""Tests for the toxicity, language and quality classifiers on held-out documents."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from supplymart.llm import queries
from supplymart.llm.language import train_language_model
from supplymart.llm.learning import sample_examples, logistic
from supplymart.llm.quality import Network, fit_temperature, train_quality
from supplymart.llm.random_indexing import DIMENSIONS, POOLED_WIDTHS, build_word_vectors
from supplymart.llm.toxicity import drop_toxic, train_toxicity
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    no_documents,
    odd_documents,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels_df(spark, pairs):
    return make_df(spark, "doc_id bigint, label int", list(pairs))


def apply_to_texts(spark, column_fn, texts):
    return [
        value
        for _, value in sorted(
            documents(spark, texts).select("doc_id", column_fn(F.col("text"))).collect()
        )
    ]


@pytest.mark.parametrize(
    ("query", "label", "rare", "threshold", "least"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.5, 0.9),
        (queries.quality_scores, "quality", 0, 0.3, 0.95),
    ],
)
def test_precision_and_recall_on_held_out_documents(
    spark, large_dir, query, label, rare, threshold, least
):
    predictions = {row.doc_id: row for row in query(spark, large_dir).collect()}
    assert len(predictions) == len(table(large_dir, "documents"))
    assert all(
        row[1:] == (held_out(row.doc_id), row.score, row.score >= threshold)
        for row in predictions.values()
    )
    held_out_rows = [
        row for row in table(large_dir, "labels") if held_out(row["doc_id"])
    ]
    true_ids = {row["doc_id"] for row in held_out_rows if row[label] == rare}
    predicted_ids = {
        row["doc_id"]
        for row in held_out_rows
        if predictions[row["doc_id"]].predicted == rare
    }
    assert len(true_ids & predicted_ids) >= least * max(
        len(true_ids), len(predicted_ids)
    )


def test_language_accuracy_on_held_out_documents(spark, large_dir):
    true_languages = {
        row["doc_id"]: row["lang"] for row in table(large_dir, "documents")
    }
    predictions = queries.document_languages(spark, large_dir).collect()
    assert len(predictions) == len(true_languages) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.document_languages],
)
def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path, query):
    for name, overrides in (
        ("labels", {"toxic": 1, "quality": 0}),
        ("documents", {"lang": "xx", "source": "other"}),
    ):
        rows = [
            row | overrides if held_out(row["doc_id"]) else row
            for row in table(tiny_dir, name)
        ]
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    assert_rows(
        query(spark, str(tmp_path)), collect_sorted_rows(query(spark, tiny_dir))
    )


def test_ngrams_detect_unseen_misspellings_of_toxic_words(spark):
    # "grumblewort" is an insult made up for the test.
    texts = [
        generate_text(seed, 40) + " grumblewort" * (seed % 4 == 0)
        for seed in range(200)
    ]
    model = train_toxicity(
        documents(spark, texts),
        make_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(200))),
    )
    unseen_texts = [
        f"{generate_text(999, 40)} {word}"
        for word in ("GRUMBLEWORTZ", "grumbleworrt", "pleasant")
    ]
    assert [
        score >= 0.5 for score in apply_to_texts(spark, model.score, unseen_texts)
    ] == [True, True, False]


def test_distinguishes_similar_languages_within_a_family(spark):
    # Synthetic languages: the three in the same family differ by one syllable.
    syllables_by_lang = {
        "da": "ka lo mi nu øy",
        "nb": "ka lo mi nu ei",
        "sv": "ka lo mi nu äj",
        "qq": "жи за бу",
    }
    rows = [
        (n, generate_text(n, 60, syllables_by_lang[lang]), lang)
        for n, lang in enumerate(list(syllables_by_lang) * 30)
    ]
    model = train_language_model(
        make_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    predictions = apply_to_texts(
        spark,
        model.identify,
        [generate_text(999, 60, syllables) for syllables in syllables_by_lang.values()],
    )
    assert [row[:2] for row in predictions] == [
        ("Germanic", "da"),
        ("Germanic", "nb"),
        ("Germanic", "sv"),
        ("qq", "qq"),
    ]


def test_words_with_same_context_have_similar_vectors(spark):
    texts = ["my cat sleeps", "my dog sleeps", "seven plus one", generate_text(1, 2000)]
    cat, dog, plus = build_word_vectors(documents(spark, texts)).pool(
        pa.array(["cat", "dog", "plus"])
    )[:, :DIMENSIONS]
    assert cat @ dog > cat @ plus + 0.2


def test_network_is_confident_on_both_classes_with_imbalanced_weights():
    features = np.random.default_rng(0).standard_normal(
        (4000, sum(POOLED_WIDTHS)), np.float32
    )
    labels = np.arange(4000) % 2
    features[:, -1] += 20 * labels
    probabilities = logistic(
        Network.fit(features, labels, np.float32([0.1, 1.9])[labels]).logits(features)
    )
    assert (
        probabilities[labels == 0].mean() < 0.01
        and probabilities[labels == 1].mean() > 0.99
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = rng.random(5000) < logistic(logits)
    assert fit_temperature(3 * logits, labels, np.ones(5000)) == pytest.approx(
        3, rel=0.1
    )


def test_sampling_caps_size_keeps_minority_class_and_reweights(spark):
    sample_df = sample_examples(
        documents(spark, ["x"] * 1000),
        make_labels_df(spark, ((n, int(n < 10)) for n in range(1000))),
        100,
    )
    totals_df = sample_df.groupBy("label").agg(
        F.count("*"), F.round(F.sum("weight"), 6)
    )
    assert collect_sorted_rows(totals_df) == [(0, 90, 99.0), (1, 10, 1.0)]


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_scores_every_row_with_edge_case_documents_and_labels(spark, train):
    edge_case_df = odd_documents(spark)
    labels_df = make_labels_df(
        spark,
        [(1, 0), (2, 0), (4, None), (5, 1), (5, 0), (None, 1), (6, 0), (7, 7), (99, 1)],
    )
    scores = [
        row[0]
        for row in edge_case_df.select(
            train(edge_case_df, labels_df).score(F.col("text"))
        ).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[4] == pytest.approx(
        scores[5]
    )


@pytest.mark.parametrize(
    ("train", "untaught"), [(train_toxicity, 0.12), (train_quality, 0.5)]
)
def test_handles_single_class_and_empty_training_sets(spark, train, untaught):
    def train_and_score(training_df, labels):
        return apply_to_texts(
            spark, train(training_df, make_labels_df(spark, labels)).score, ["any text"]
        )[0]

    documents_df = documents(spark, ["a b", "c d"])
    assert (
        train_and_score(documents_df, [(0, 0), (1, 0)]) < 0.3
        and train_and_score(documents_df, [(0, 1), (1, 1)]) > 0.5
    )
    assert train_and_score(no_documents(spark), []) == pytest.approx(untaught, abs=0.01)


def test_toxicity_filter_leaves_non_toxic_rows_unchanged(spark):
    edge_case_df = odd_documents(spark)
    assert_rows(
        drop_toxic(
            edge_case_df, train_toxicity(edge_case_df, make_labels_df(spark, [(5, 0)]))
        ),
        collect_sorted_rows(edge_case_df),
    )


def test_language_is_undetermined_for_text_without_letters_or_untrained_model(spark):
    edge_case_df = odd_documents(spark)
    predictions = [
        row[0]
        for row in edge_case_df.select(
            train_language_model(edge_case_df).identify(F.col("text"))
        ).collect()
    ]
    assert predictions[:4] == [("und", "und", 0.0)] * 4 and {
        row.lang for row in predictions[4:]
    } <= {"de", "en"}
    assert apply_to_texts(
        spark, train_language_model(no_documents(spark)).identify, ["words"]
    ) == [("und", "und", 0.0)]

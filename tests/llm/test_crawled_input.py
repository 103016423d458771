"""Tests for web crawl input: text containing invalid UTF-8, and URLs as document IDs."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supplymart.llm.corpus import get_training_vocabulary
from supplymart.llm.decontamination import find_contamination
from supplymart.llm.language import train_language_model
from supplymart.llm.licenses import scan_licenses
from supplymart.llm.packing import pack_documents
from supplymart.llm.toxicity import train_toxicity
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows

# Synthetic pages with invalid UTF-8: a Latin-1 letter, a truncated multibyte sequence, and invalid start bytes.
PAGES = [
    ("a.example/1", b"un caf\xe9 au lait. All rights reserved.", "fr", 0),
    ("a.example/2", b"cut off in the middle \xe6\xbc", "en", 1),
    ("a.example/3", b"\xff\xfe", "en", 0),
    ("a.example/4", b"nothing is wrong here", "en", 0),
]


def replaced(text):
    return text.decode(errors="replace").encode()


def make_crawl_df(spark, preprocess=bytes):
    rows = [
        (url, preprocess(text), lang, label, "a.example", 0)
        for url, text, lang, label in PAGES
    ]
    raw_df = make_df(
        spark,
        "doc_id string, text binary, lang string, label int, source string, n_chars bigint",
        rows,
    )
    return raw_df.withColumn("text", F.col("text").cast("string"))


def packed(pages):
    return pack_documents(pages, get_training_vocabulary())


def contamination(pages):
    return find_contamination(pages, pages.withColumnRenamed("doc_id", "item_id"))


def toxicity(pages):
    return pages.select("doc_id", train_toxicity(pages, pages).score(F.col("text")))


def languages(pages):
    return pages.select("doc_id", train_language_model(pages).identify(F.col("text")))


@pytest.mark.parametrize("operator", [packed, contamination, toxicity, languages])
def test_invalid_utf8_is_decoded_as_replacement_characters(spark, operator):
    expected = collect_sorted_rows(operator(make_crawl_df(spark, replaced)))
    assert sorted(row[0] for row in expected) == [page[0] for page in PAGES]
    assert_rows(operator(make_crawl_df(spark)), expected)


def test_license_match_offsets_refer_to_raw_bytes(spark):
    [match] = scan_licenses(make_crawl_df(spark)).select(F.inline("matches")).collect()
    assert PAGES[0][1][match.start : match.end] == b"All rights reserved"


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_only_line_dedup_stage_replaces_invalid_utf8(spark, sample_dir, name):
    actual_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_crawl_df(spark), sample_dir
    )
    to_expected_bytes = replaced if name == "line_dedup" else bytes
    assert_rows(
        actual_df.select("doc_id", F.hex("text")),
        [(page[0], to_expected_bytes(page[1]).hex().upper()) for page in PAGES],
    )

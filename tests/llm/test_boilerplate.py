"""Tests for boilerplate removal, using handwritten cases and reference SQL."""

import pytest
from pyspark.sql import functions as F

from supplymart.llm import queries
from supplymart.llm.boilerplate import strip_boilerplate
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    no_documents,
    odd_documents,
    generate_text,
    run_duckdb_query,
)


def run_strip_boilerplate(spark, pages, **thresholds):
    pages_df = make_df(
        spark,
        "doc_id int, url string, text string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    cleaned_df = strip_boilerplate(
        pages_df, F.try_parse_url("url", F.lit("HOST")), **thresholds
    )
    return [row.text for row in sorted(cleaned_df.collect())]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_query_matches_sql_with_and_without_broadcast(
    spark, sample_dir, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = run_duckdb_query(queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL, sample_dir)
    assert_rows(queries.documents_without_boilerplate(spark, sample_dir), expected)


def test_detects_boilerplate_per_host(spark):
    pages = [
        ("http://a.example/1", "Menu\nhalf\n\none\n"),
        ("http://a.example/2", " Menu\t\r\nhalf\n\ntwo"),
        ("http://a.example/3", "Menu"),
        ("http://a.example/4", "thrice\n\nthrice\nthrice"),
        ("http://b.example/1", "Menu"),
        ("http://b.example/2", None),
        *[("no address", "Menu")] * 3,
    ]
    assert run_strip_boilerplate(spark, pages, ratio=0.5, min_pages=1) == [
        "half\n\none\n",
        "half\n\ntwo",
        "",
        "thrice\n\nthrice\nthrice",
        "Menu",
        None,
        "Menu",
        "Menu",
        "Menu",
    ]


def test_skips_hosts_below_min_pages(spark):
    pages = [("http://a.example", "Menu")] * 4 + [("http://b.example", "Menu")] * 5
    assert run_strip_boilerplate(spark, pages) == ["Menu"] * 4 + [""] * 5


def test_removes_footers_on_more_than_one_percent_of_pages(spark):
    bodies = [generate_text(seed, 1 if seed == 10 else 30) for seed in range(1000)]
    footers = (
        ["\nRare"] * 10 + ["\nShare this"] * 11 + ["\nSubscribe"] * 48 + [""] * 931
    )
    pages = [
        ("http://a.example", body + footer) for body, footer in zip(bodies, footers)
    ]
    assert (
        run_strip_boilerplate(spark, pages)
        == [f"{body}\nRare" for body in bodies[:10]] + bodies[10:]
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_removes_footers_but_preserves_bodies_of_exact_and_near_duplicates(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    first, second, third = (
        "\n".join(generate_text(seed + line, 20) for line in range(4))
        for seed in (1000, 2000, 3000)
    )
    bodies = (
        [first] * 6
        + [second] * 25
        + [generate_text(4000, 20)] * 12
        + [f"{third} {number}" for number in range(15)]
    )
    bodies += [generate_text(seed, 30) for seed in range(500 - len(bodies))]
    menu = generate_text(5000, 200)
    footer_page_ids = {*range(6), *range(100, 110)}
    texts = [
        f"{menu}\n{body}" + "\nSubscribe" * (n in footer_page_ids)
        for n, body in enumerate(bodies)
    ]
    assert (
        run_strip_boilerplate(spark, [("http://a.example", text) for text in texts])
        == bodies
    )


def test_handles_many_boilerplate_lines_per_page(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    unique_lines = list("abcde")
    assert (
        run_strip_boilerplate(
            spark,
            [("http://a.example", f"{boilerplate}\n{line}") for line in unique_lines],
        )
        == unique_lines
    )


def test_preserves_all_columns_of_edge_case_rows(spark, no_broadcast):
    edge_case_df = odd_documents(spark)
    expected_df = edge_case_df.withColumn(
        "text", F.when(F.col("text").startswith("Twice"), "").otherwise(F.col("text"))
    )
    actual_df = strip_boilerplate(edge_case_df, F.col("source"), min_pages=2)
    assert actual_df.dtypes == edge_case_df.dtypes
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(no_documents(spark), F.col("source")).collect() == []

"""Test the corpus pipeline with injected bad documents and edge-case input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import no_documents, odd_documents, generate_text, table


def test_stages_remove_injected_bad_documents_and_keep_clean_ones(spark, tmp_path):
    # All texts are synthetic, including the toxic term "grumblewort".
    benchmark_passage = generate_text(1000, 12)
    texts = [
        generate_text(seed, 80)
        + " grumblewort grumblewort" * (seed < 30)
        + "\nThe same footer"
        for seed in range(120)
    ]
    texts += [
        generate_text(50, 80).upper(),
        f"{generate_text(1001, 40)} {benchmark_passage}",
        generate_text(1002, 6000),
    ]
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "source": "a", "n_chars": 0}
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id < 30)} for doc_id in range(10, 120)
        ],
        "benchmark": [{"item_id": 1, "text": benchmark_passage}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    chunks = sorted(
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece"
        )
    )
    assert [retained_id for retained_id, chunk_index in chunks if chunk_index == 0] == [
        *range(30, 120),
        122,
    ]
    assert (122, 1) in chunks


def test_retains_most_documents_and_cleans_up_intermediate_data(
    spark, tiny_dir, scratch_left
):
    retained_count = corpus_pipeline.run(spark, tiny_dir).filter("piece = 0").count()
    assert 0.7 < retained_count / len(table(tiny_dir, "documents")) < 0.95
    assert scratch_left() == ["best_fit_packing"]


@pytest.mark.parametrize("make", [odd_documents, no_documents])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_and_empty_input(
    spark, sample_dir, name, stage, make
):
    input_df = make(spark)
    result_df = stage(spark, input_df, sample_dir)
    assert bool(result_df.collect()) == (make is odd_documents)
    assert (result_df.dtypes == input_df.dtypes) == (name != "best_fit_packing")

"""Tests for versioned tables, CSV datasets and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from supplymart.errors import ConcurrentChange, JobError, MissingInput
from supplymart.jobs.loading import append_new_rows, upsert_into
from supplymart.schemas import RAW_DISPATCH, REQUEST
from supplymart.session import run_concurrently
from supplymart.sources import scratch
from supplymart.sources.csv_files import read_text_csv, read_typed_csv, write_csv
from supplymart.sources.feeds import read_drop, read_feed, read_registry
from supplymart.sources.table import Table
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted_rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "año [1] 100%" / "table"))


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", list(rows)).coalesce(1)


def test_missing_table_raises_and_empty_table_keeps_schema(table):
    with pytest.raises(MissingInput):
        table.read()
    assert table.create({"key": "varchar(5)"}).read().dtypes == [("key", "string")]
    assert table.read().count() == 0


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 0)))
    with pytest.raises(SPARK_EXCEPTIONS):
        table.replace(
            table.read().withColumn(
                "value", F.assert_true(F.col("value") > 0).cast("int")
            )
        )
    assert_rows(table.read(), [("a", 1), ("b", 0)])


def test_reads_use_snapshot_isolation(spark, table):
    table.replace(make_key_value_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert_rows(table.read(), [("a", 2)])
    table.truncate()
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [])


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    table.append(make_key_value_df(spark, ("a", 1), (None, 2), ("b", 3)))
    first_append_files = table.read().inputFiles()
    table.append(make_key_value_df(spark, ("c", 4)))
    files_before = set(table.read().inputFiles())

    for _ in range(2):
        upsert_into(
            table,
            make_key_value_df(spark, ("a", None), (None, 20), ("d", 5)),
            ["key"],
            notes={"drop": 7},
        )
        assert_rows(
            table.read(), [("a", None), (None, 20), ("b", 3), ("c", 4), ("d", 5)]
        )
    assert files_before - set(table.read().inputFiles()) == set(first_append_files)
    assert table.version().notes == {"drop": 7}


def test_superseded_files_are_listed_but_not_deleted(spark, table):
    assert table.create({"key": "string", "value": "int"}).superseded_files() == []
    table.replace(make_key_value_df(spark, ("a", 1)))
    snapshot_df = table.read()
    snapshot_files = table.files()
    table.replace(make_key_value_df(spark, ("b", 2)))
    assert table.superseded_files() == snapshot_files
    assert_rows(snapshot_df, [("a", 1)])


def test_noop_write_does_not_create_a_version(spark, table):
    append_new_rows(table, make_key_value_df(spark, ("a", 1), ("a", 1)))
    version = table.version()
    append_new_rows(table, make_key_value_df(spark, ("a", 1)))
    upsert_into(table, make_key_value_df(spark), ["key"])
    assert table.version() == version
    assert_rows(table.read(), [("a", 1)])


def test_concurrent_write_is_detected(spark, table):
    table.append(make_key_value_df(spark, ("a", 1)))

    def append_during_rewrite(df):
        table.append(make_key_value_df(spark, ("b", 2)))
        return df

    with pytest.raises(ConcurrentChange):
        table.rewrite(table.files_of(table.locate()), append_during_rewrite)
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_copied_table_reads_its_own_files(spark, tmp_path):
    Table(spark, str(tmp_path / "original")).append(make_key_value_df(spark, ("a", 1)))
    copied_table = Table(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copied_table.read().inputFiles())
    assert_rows(copied_table.read(), [("a", 1)])


def test_csv_round_trip_preserves_strings_and_reads_empty_string_as_null(
    spark, tmp_path
):
    values = [
        None,
        "",
        " padded ",
        "a;b",
        '3/4"',
        '"',
        "back\\",
        '\\"',
        "#1",
        "NA",
        "ñ€",
        "\0;",
        "x" * 50_000,
    ]
    output_dir = write_csv(
        make_df(spark, "n int, text string", list(enumerate(values))),
        str(tmp_path),
        "export",
    )
    expected = [(n, value or None) for n, value in enumerate(values)]
    assert_rows(
        read_typed_csv(spark, output_dir, {"n": "int", "text": "string"}), expected
    )


def test_arrays_are_exported_as_json(spark, tmp_path):
    output_dir = write_csv(
        make_df(spark, "cells array<string>", [(["a;b", None],)]),
        str(tmp_path),
        "export",
    )
    assert_rows(read_text_csv(spark, output_dir), [('["a;b",null]',)])


@pytest.mark.parametrize("content", ["text;n\n1;2\n", "n;text\nx;y\n"])
def test_typed_csv_rejects_header_mismatch_and_malformed_values(
    spark, tmp_path, content
):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_typed_csv(
            spark, str(tmp_path / "in.csv"), {"n": "int", "text": "string"}
        ).collect()


@pytest.mark.parametrize("read", [read_text_csv, read_feed])
def test_text_csv_handles_quotes_bom_and_missing_value_tokens(spark, tmp_path, read):
    (tmp_path / "in.csv").write_text(
        '\ufeffAño;No. 2\n007;"a;""b""\nc"\nN/A; NA\n', encoding="utf-8"
    )
    df = read(spark, str(tmp_path / "in.csv"))
    assert df.columns == ["Año", "No. 2"]
    assert_rows(df, [("007", 'a;"b"\nc'), (None, " NA")])


def test_read_registry_preserves_row_order_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "8192")
    lines = [f"{n};LIMA;P;D;-1,5;-70" for n in range(3000)]
    (tmp_path / "r.csv").write_text(
        "\n".join(["COD_UE;DEPARTAMENTO;PROVINCIA;DISTRITO;LATITUD;LONGITUD", *lines])
    )
    registry_df = read_registry(spark, str(tmp_path / "r.csv"))
    assert [row.cod_ue for row in registry_df.orderBy("src_seq").collect()] == [
        str(n) for n in range(3000)
    ]
    assert set(collect_sorted_rows(registry_df, "nombre", "norte")) == {(None, "-1,5")}


def test_read_drop_adds_sequence_and_date_and_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(";".join(REQUEST).upper() + "\nVACUNAS\n")
    row = read_drop(spark, str(tmp_path / "orders.csv"), REQUEST).first()
    assert (row.src_seq, row.estrategia, row.meta) == (
        1,
        "VACUNAS",
        None,
    ) and row.drop_date
    with pytest.raises(JobError, match="another layout"):
        read_drop(spark, str(tmp_path / "orders.csv"), RAW_DISPATCH)


def test_scratch_files_are_written_to_configured_directory(spark):
    scratch_root = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        scratch_root in path
        for path in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )
    with scratch.working_folder(spark, "numbers") as working_dir:
        assert scratch.write_and_reload(spark.range(3), working_dir).count() == 3
        local_path = Path(working_dir.removeprefix("file://"))
        assert local_path.parent == Path(scratch_root) and local_path.exists()
    assert not local_path.exists()


def test_scratch_root_does_not_fall_back_to_local_directory_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_cleans_up_its_own_files_across_threads_even_on_failure(
    spark, scratch_left
):
    unscoped_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.scratch_scope():
        outer_df = scratch.materialize(unscoped_df, "outer")
        with pytest.raises(JobError), scratch.scratch_scope():
            run_concurrently(
                spark,
                lambda label: scratch.materialize(outer_df, label),
                ["left", "right"],
            )
            assert scratch_left() == ["lasting", "left", "outer", "right"]
            raise JobError("stopped by the test")
        assert scratch.materialize(outer_df, "later").count() == 3
        assert scratch_left() == ["lasting", "later", "outer"]
    assert scratch_left() == ["lasting"] and unscoped_df.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark, scratch_left):
    checkpointer = scratch.IterationCheckpointer("state")
    state_df = spark.range(1)
    for _ in range(3):
        state_df = checkpointer.advance(state_df.withColumn("id", F.col("id") + 1))
    assert collect_sorted_rows(state_df) == [(3,)] and scratch_left() == ["state"]

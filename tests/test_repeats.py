"""Tests that appends deduplicate rows without per-task memory growing with the row count."""

import pytest
from pyspark.sql import functions as F

from supplymart.jobs import staging
from supplymart.jobs.deploy import deploy
from supplymart.jobs.loading import append_new_rows
from supplymart.sources.table import Table
from tests.building import make_df
from tests.comparing import assert_rows


@pytest.fixture
def table(warehouse):
    return warehouse.quarantine("lines")


@pytest.fixture
def holding_steps(monkeypatch):
    """Record, for each table write, the physical plan operators that buffer rows in memory."""
    operators_per_write = []
    write_files = Table.write_files

    def spy_write_files(table, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        operators_per_write.append(
            [operator for operator in ("Aggregate", "Sort", "Join") if operator in plan]
        )
        return write_files(table, df)

    monkeypatch.setattr(Table, "write_files", spy_write_files)
    return operators_per_write


def records(spark, start, end):
    """Generate synthetic 1 KB records that compress poorly."""
    hashes = [F.sha2(F.concat_ws("-", "id", F.lit(salt)), 512) for salt in range(8)]
    return spark.range(start, end).withColumn("record", F.concat(*hashes))


def test_unique_rows_are_appended_without_buffering(spark, table, holding_steps):
    append_new_rows(table, records(spark, 0, 100))
    append_new_rows(table, records(spark, 100, 150))
    assert holding_steps == [[], []]
    assert sorted(table.read().collect()) == records(spark, 0, 150).collect()


def test_deduplication_partitions_rows_by_data_size(spark, table, configure):
    configure("spark.sql.shuffle.partitions", "1")
    append_new_rows(table, records(spark, 0, 30_000).union(records(spark, 0, 10)))
    row_counts = [spark.read.parquet(file).count() for file in table.files()]
    assert sum(row_counts) == table.read().select("id").distinct().count() == 30_000
    assert max(row_counts) < 10_000


def test_distinct_rows_with_colliding_hashes_are_both_kept(spark, table):
    df = make_df(spark, "one string, other string", [("a", None), (None, "a")])
    assert df.select(F.xxhash64(F.struct("*"))).distinct().count() == 1
    append_new_rows(table, df.filter("one IS NULL"))
    append_new_rows(table, df.union(df))
    assert_rows(table.read(), [("a", None), (None, "a")])
    assert table.superseded_files() == []


def test_rejected_rows_bypass_staging_and_stay_quarantined_after_redeploy(
    spark, warehouse, holding_steps
):
    deploy(warehouse)
    # Synthetic facilities; the second one's code exceeds the maximum length.
    facilities = [{"src_seq": 1, "cod_ue": "100"}, {"src_seq": 2, "cod_ue": "9" * 51}]
    staging_table = staging.stage_registry(
        warehouse, make_df(spark, "facility_registry", facilities)
    )
    assert_rows(staging_table.read().select("src_seq"), [(1,)])
    assert holding_steps == [[]]
    deploy(warehouse)
    assert staging_table.read().isEmpty()
    assert_rows(warehouse.quarantine(staging.REGISTRY).read().select("src_seq"), [(2,)])

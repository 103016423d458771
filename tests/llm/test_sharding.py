"""Test shard assignment and the balance and stability of the slot-to-shard lookup table."""

import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from supplymart.llm import queries
from supplymart.llm.sharding import (
    SHARDS,
    SLOTS,
    assign_shards,
    assign_slots,
    write_shards,
)
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import documents, no_documents, odd_documents, table


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    slot_to_shard = assign_slots([7, 3, 90], 101)
    assert Counter(slot_to_shard) == {3: 34, 7: 34, 90: 33}
    assert assign_slots([90, 7, 3, 3], 101) == slot_to_shard


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = assign_slots(range(100), SLOTS)
    after = assign_slots(set(range(100)) - {41}, SLOTS)
    assert (
        sum(
            old_shard != new_shard
            for old_shard, new_shard in zip(before, after)
            if old_shard != 41
        )
        < 0.01 * SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [([1], 100), ([], 101), (range(8), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_config(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_assigns_documents_to_shards_by_hash_slot(spark, sample_dir):
    def compute_slot(doc_id):
        return (
            (xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=42) + 2**63) % 2**64
            - 2**63
        ) % SLOTS

    slot_to_shard = assign_slots(SHARDS, SLOTS)
    rows = [
        (*row.values(), compute_slot(row["doc_id"]))
        for row in table(sample_dir, "documents")
    ]
    assert_rows(
        queries.sharded_documents(spark, sample_dir),
        [(*row, slot_to_shard[row[-1]]) for row in rows],
    )


def test_shard_assignment_avoids_python_execution_and_shuffles(
    spark, sample_dir, no_broadcast
):
    plan = (
        queries.sharded_documents(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and not re.search(
        r"Python|Arrow|Pandas|RDD|\bExchange", plan
    )


def test_preserves_edge_case_rows_and_colocates_equal_keys(spark):
    edge_case_df = odd_documents(spark)
    sharded_df = assign_shards(edge_case_df, "doc_id", range(5), 101)
    assert_rows(
        sharded_df.drop("slot", "shard"),
        collect_sorted_rows(edge_case_df.drop("slot", "shard")),
    )
    assignments = set(collect_sorted_rows(sharded_df, "doc_id", "shard"))
    assert len(assignments) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) <= set(range(5))
    assert (
        assign_shards(edge_case_df, "shard", range(5), 101)
        .select("shard")
        .distinct()
        .count()
        == 1
    )
    assert assign_shards(no_documents(spark), "doc_id").collect() == []


def test_shards_round_trip_through_partitioned_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, list(map(str, range(200)))), "doc_id", [1, 2], 101
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=1",
        "shard=2",
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")), collect_sorted_rows(sharded_df)
    )

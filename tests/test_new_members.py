"""Tests for detecting new dimension members."""

import pytest

from supplymart.operators.merge import find_new_members
from supplymart.plans.dispatch_mart import PRODUCT_DIM
from supplymart.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    ("threshold", "drops_known_first"), [("10m", True), ("-1", False)]
)
def test_anti_join_precedes_deduplication_only_when_dimension_is_broadcast(
    spark, configure, capsys, threshold, drops_known_first
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    dimension_df = materialize(
        make_df(spark, "dim_producto", [(1, "007", None, "GASA")]), "stored"
    )
    lines = [
        (1, "007", "1", "OTHER"),
        (3, "008", "3", "LATER"),
        (2, "008", "2", "VENDA"),
        (4, None, "4", "NO CODE"),
    ]
    schema = (
        "src_seq bigint, codigo_siga string, codigo_sismed string, descripcion string"
    )
    feed_df = materialize(make_df(spark, schema, lines), "feed")
    new_members_df = find_new_members(PRODUCT_DIM, dimension_df, feed_df, ["src_seq"])
    new_members_df.explain()
    dedup_input_plan = capsys.readouterr().out.partition("partial_min_by")[2]
    assert ("LeftAnti" in dedup_input_plan) == drops_known_first
    assert collect_sorted_rows(
        new_members_df, "codigo_siga", "codigo_sismed", "descripcion"
    ) == [("008", "2", "VENDA")]

"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from supplymart.queries import (
    audit,
    feed_quality,
    geography,
    kpis,
    landing,
    operations,
    requests,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


@pytest.mark.parametrize(
    "query",
    [
        kpis.kpi_lead_time_by_department,
        kpis.kpi_top_products,
        kpis.kpi_risk_audit,
        kpis.kpi_sla_compliance,
        operations.reconciliation_ageing,
        operations.daily_warehouse_backlog,
        requests.request_fill_rate,
        requests.lookup_miss_report,
        geography.match_destinations,
        geography.suggest_near_matches,
        feed_quality.dispatch_correction_log,
        landing.clean_landing_records,
        audit.unit_price_outliers,
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, tiny_dir, no_broadcast, query
):
    assert not re.search(
        "Broadcast|CartesianProduct|Python|InArrow",
        get_executed_plan(query(spark, tiny_dir)),
    )


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    assert "EqualTo(id_fecha_conciliacion,-1)" in get_executed_plan(
        kpis.kpi_pending_reconciliation(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [(audit.audit_summary, 3), (feed_quality.date_order_errors, 8)],
)
def test_unused_columns_are_pruned(spark, tiny_dir, query, columns):
    [schema] = re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(query(spark, tiny_dir))
    )
    assert len(schema.split(",")) == columns


@pytest.mark.parametrize(
    "query",
    [
        kpis.kpi_sla_compliance,
        kpis.cancellations_by_place,
        operations.approx_distinct_reach,
    ],
)
def test_multi_level_aggregations_scan_fact_table_once(spark, tiny_dir, query):
    assert (
        get_executed_plan(query(spark, tiny_dir)).count("fact_distribucion.parquet")
        == 1
    )


@pytest.mark.parametrize("query", [kpis.kpi_top_products, kpis.kpi_risk_audit])
def test_top_k_queries_avoid_global_sort(spark, tiny_dir, query):
    assert "TakeOrderedAndProject" in get_executed_plan(query(spark, tiny_dir))

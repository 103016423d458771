"""Tests that queries expressible in SQL match DuckDB on data with edge cases and hot keys."""

import math

import pytest

from supplymart.queries import (
    feed_quality,
    kpis,
    operations,
    staging,
)
from tests.comparing import assert_matches_sql, connect_duckdb


def test_all_rejected_lines_are_quarantined_with_reason(spark, awkward_dir):
    quarantined_df = staging.quarantine_refused_dispatches(spark, awkward_dir).dropna(
        subset=["reason", "record"]
    )
    assert_matches_sql(
        quarantined_df.drop("reason", "record"),
        staging.REJECTED_DISPATCHES_SQL,
        awkward_dir,
    )


def _assert_estimates_close(spark_rows, sql, data_dir, exact_columns):
    with connect_duckdb(data_dir) as connection:
        expected = {
            row[:exact_columns]: row[exact_columns:]
            for row in connection.sql(sql).fetchall()
        }
    estimates = {row[:exact_columns]: row[exact_columns:] for row in spark_rows}
    assert estimates.keys() == expected.keys()
    for group, exact_values in expected.items():
        assert estimates[group] == pytest.approx(exact_values, rel=0.05, abs=2)


def test_approx_cardinalities_are_within_tolerance(spark, awkward_dir):
    rows = feed_quality.approx_column_cardinality(spark, awkward_dir).collect()
    _assert_estimates_close(
        rows, feed_quality.EXACT_CARDINALITY_SQL, awkward_dir, exact_columns=2
    )


def test_approx_distinct_reach_is_within_tolerance(spark, awkward_dir):
    rows = operations.approx_distinct_reach(spark, awkward_dir).collect()
    _assert_estimates_close(
        rows, operations.EXACT_REACH_SQL, awkward_dir, exact_columns=3
    )


def test_approx_percentiles_are_within_one_percent_rank_error(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        lead_times = {
            row[:2]: row[2]
            for row in connection.sql(operations.SORTED_LEAD_TIMES_SQL).fetchall()
        }
    rows = operations.approx_lead_time_percentiles(spark, awkward_dir).collect()
    assert {row[:2]: row.despachos for row in rows} == {
        group: len(days) for group, days in lead_times.items()
    }
    for row in rows:
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = math.floor((quantile - 0.01) * row.despachos)
            max_rank = math.ceil((quantile + 0.01) * row.despachos)
            assert estimate in lead_times[row[:2]][max(min_rank - 1, 0) : max_rank]


def test_ordered_reports_return_sorted_rows(spark, awkward_dir):
    amounts = [
        row.monto_total_distribuido
        for row in kpis.kpi_lead_time_by_department(spark, awkward_dir).collect()
    ]
    assert amounts == sorted(
        amounts, key=lambda amount: -math.inf if amount is None else -amount
    )
    issue_dates = [
        row.fecha_emision
        for row in kpis.kpi_pending_reconciliation(spark, awkward_dir).collect()
    ]
    assert issue_dates == sorted(issue_dates)

"""Tests for scoring with each model type and evaluating trained models on held-out facts."""

import pickle
from datetime import date

import numpy as np
import pytest

from supplymart.errors import MissingInput
from supplymart.jobs.enrichment import score_pending
from supplymart.queries import risk
from supplymart.risk import training
from supplymart.risk.model import load_model
from tests.comparing import connect_duckdb

AUC_THRESHOLD = 0.72


class RateEstimator:
    """Stub estimator that returns its first feature as the prediction and has no `predict_proba`."""

    def predict(self, features):
        assert features.shape[1] == 3
        return features[:, 0]


class QuantityEstimator(RateEstimator):
    def predict_proba(self, features):
        return np.column_stack([1 - features[:, 1] / 1000, features[:, 1] / 1000])


def compute_roc_auc(rows):
    late_scores, on_time_scores = (
        np.array([row.probability for row in rows if row.late is label])
        for label in (True, False)
    )
    return (np.sign(late_scores[:, None] - on_time_scores[None, :]).mean() + 1) / 2


@pytest.fixture(scope="module")
def outcomes(sample_dir):
    with connect_duckdb(sample_dir) as connection:
        return connection.sql(
            f"SELECT id_hecho, issued, exited, late FROM ({risk.LABELLED_FACTS_SQL})"
        ).fetchall()


def test_load_model_raises_on_missing_model_or_encoders(spark, tiny_dir):
    model_path = f"{tiny_dir}/risk_trees.parquet"
    encoders_path = f"{tiny_dir}/risk_rates.parquet"
    with pytest.raises(MissingInput, match="risk model"):
        load_model(spark, f"{model_path}.absent", encoders_path)
    with pytest.raises(MissingInput, match="risk encoders"):
        load_model(spark, model_path, f"{encoders_path}.absent")


def test_trained_model_meets_auc_threshold_on_temporal_holdout(
    spark, sample_dir, outcomes
):
    predictions = risk.train_risk_model(spark, sample_dir).collect()
    expected = [
        (fact_id, "train" if issue_date < risk.TEST_FROM else "test", is_late)
        for fact_id, issue_date, _, is_late in outcomes
    ]
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert (
        compute_roc_auc([row for row in predictions if row.split == "test"])
        >= AUC_THRESHOLD
    )


def test_quarterly_retraining_uses_only_outcomes_known_before_each_quarter(
    spark, sample_dir, outcomes
):
    predictions = risk.retrain_risk_model_quarterly(spark, sample_dir).collect()
    latest_year = max(issue_date.year for _, issue_date, _, _ in outcomes)
    quarter_starts = {
        fact_id: date(latest_year, (issue_date.month - 1) // 3 * 3 + 1, 1)
        for fact_id, issue_date, _, _ in outcomes
        if issue_date.year == latest_year
    }
    train_counts = {
        start: sum(
            max(issue_date, exit_date) < start
            for _, issue_date, exit_date, _ in outcomes
        )
        for start in set(quarter_starts.values())
    }
    assert sorted(row[:3] for row in predictions) == sorted(
        (fact_id, start, train_counts[start])
        for fact_id, start in quarter_starts.items()
    )
    assert compute_roc_auc(predictions) >= AUC_THRESHOLD

"""Queries for scoring, training and evaluating the late-dispatch model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs import enrichment
from supplymart.queries import sql_terms as sql
from supplymart.queries.geography import ENRICHED_LOCATIONS_SQL
from supplymart.queries.inputs import (
    read,
    load_stored_model,
    read_stored_star,
    create_warehouse_with_mart,
)
from supplymart.queries.kpis import SHIPPED_FACTS_SQL
from supplymart.risk import analysis, features, training
from supplymart.sources.scratch import new_folder

TEST_FROM = date(2023, 7, 1)

FACT_FEATURES_SQL = """
SELECT id_hecho, riesgo_sal, coalesce(d.rate, 0.5) AS tasa_riesgo_departamento,
       coalesce(p.rate, 0.5) AS tasa_riesgo_provincia, coalesce(e.rate, 0.5) AS tasa_riesgo_estrategia,
       coalesce(cantidad_despachada, 0)::DOUBLE AS cantidad_despachada, coalesce(monto_total, 0)::DOUBLE AS monto_total
FROM fact_distribucion JOIN dim_ubicacion USING (id_ubicacion) JOIN dim_estrategia USING (id_estrategia)
     LEFT JOIN risk_rates d ON d.feature = 'departamento' AND d.category = departamento
     LEFT JOIN risk_rates p ON p.feature = 'provincia' AND p.category = provincia
     LEFT JOIN risk_rates e ON e.feature = 'estrategia' AND e.category = estrategia
"""

PENDING_FEATURES_SQL = (
    f"SELECT * EXCLUDE (riesgo_sal) FROM ({FACT_FEATURES_SQL}) WHERE riesgo_sal IS NULL"
)


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for every unscored fact: three target-encoded rates, quantity and amount."""
    return features.pending_features(
        read_stored_star(spark, data_dir), read(spark, data_dir, "risk_rates")
    )


FEATURE_VECTORS_SQL = f"""
SELECT id_hecho, riesgo_sal,
       [tasa_riesgo_departamento, tasa_riesgo_provincia, tasa_riesgo_estrategia, cantidad_despachada, monto_total] AS x
FROM ({FACT_FEATURES_SQL})
"""

FOREST_SCORES_SQL = sql.with_forest_score(FEATURE_VECTORS_SQL)

SCORED_FACTS_SQL = f"""
SELECT id_hecho, coalesce(f.riesgo_sal, score) AS riesgo_sal, f.riesgo_sal IS NULL AND score IS NOT NULL AS scored_now
FROM fact_distribucion f LEFT JOIN ({FOREST_SCORES_SQL}) USING (id_hecho)
"""


def score_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unscored facts with the stored model, write the scores back, and return every fact's score."""
    model = load_stored_model(spark, data_dir)
    facts = enrichment.score_pending(create_warehouse_with_mart(spark, data_dir), model)
    return facts.select("id_hecho", "riesgo_sal", "scored_now")


RISK_BY_DEPARTMENT_SQL = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_LOCATIONS_SQL})
FROM (
    WITH dim_ubicacion AS (FROM enriched)
    SELECT departamento, {sql.risk_band("s.riesgo_sal")} AS categoria_riesgo_sla, count(*) AS despachos,
           count(*) FILTER (scored_now) AS scored_now, sum(monto_total)::DECIMAL(24,2) AS monto_total
    FROM ({SCORED_FACTS_SQL}) s JOIN fact_distribucion USING (id_hecho) JOIN dim_ubicacion USING (id_ubicacion)
    WHERE s.riesgo_sal IS NOT NULL GROUP BY 1, 2)
"""


def enrich_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the destinations, score the pending facts, and report risk by corrected department."""
    registry = read(spark, data_dir, "facility_registry")
    model = load_stored_model(spark, data_dir)
    return enrichment.enrich_and_score(
        create_warehouse_with_mart(spark, data_dir), registry, model
    )


LABELLED_FACTS_SQL = f"""
SELECT *, days > 30 AS late
FROM ({SHIPPED_FACTS_SQL}) JOIN dim_ubicacion USING (id_ubicacion) JOIN dim_estrategia USING (id_estrategia)
"""

LATE_RATES_SQL = f"""
SELECT feature, category, count(*) AS despachos, count(*) FILTER (late) AS tardios, tardios / despachos AS rate
FROM ({LABELLED_FACTS_SQL}) UNPIVOT (category FOR feature IN (departamento, provincia, estrategia))
GROUP BY feature, category
"""


def fit_rate_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the target encoders: the late-dispatch rate per department, province and programme."""
    return training.save_encoders(
        _read_labelled_facts(spark, data_dir), new_folder(spark, "model")
    )


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the facts issued before TEST_FROM, and predict all labelled facts."""
    return training.train_and_test(
        _read_labelled_facts(spark, data_dir), TEST_FROM, new_folder(spark, "model")
    )


def retrain_risk_model_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter of the latest year with a model trained on the data available before that quarter."""
    return training.retrain_quarterly(
        _read_labelled_facts(spark, data_dir), new_folder(spark, "models")
    )


def tune_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth by cross-validation, and save a model with the best depth."""
    return training.tune_depth(
        _read_labelled_facts(spark, data_dir), new_folder(spark, "model")
    )


ALERT_THRESHOLDS_SQL = f"""
WITH scored AS (SELECT riesgo_sal, days > 30 AS late FROM ({SHIPPED_FACTS_SQL}) WHERE riesgo_sal IS NOT NULL)
SELECT threshold, count(*) FILTER (late) AS true_pos, count(*) FILTER (NOT late) AS false_pos,
       (SELECT count(*) FROM scored WHERE late) - true_pos AS false_neg,
       (SELECT count(*) FROM scored WHERE NOT late) - false_pos AS true_neg,
       true_pos / count(*) AS "precision", true_pos / (SELECT nullif(count(*), 0) FROM scored WHERE late) AS recall
FROM (SELECT DISTINCT riesgo_sal AS threshold FROM scored) JOIN scored ON riesgo_sal >= threshold GROUP BY threshold
"""


def evaluate_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the stored scores against actual outcomes at every alert threshold."""
    return analysis.alert_thresholds(read_stored_star(spark, data_dir))


BAND_MIGRATION_SQL = f"""
SELECT coalesce({sql.risk_band("riesgo_sal")}, 'SIN PUNTAJE') AS banda_anterior, {sql.risk_band("score")} AS banda_nueva,
       count(*) AS despachos, sum(score - riesgo_sal)::DECIMAL(18,2) AS cambio_total
FROM ({FOREST_SCORES_SQL}) GROUP BY 1, 2
"""


def rescore_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dispatches would move between risk bands if the stored model rescored the full history."""
    return analysis.compute_band_migration(
        read_stored_star(spark, data_dir), load_stored_model(spark, data_dir)
    )


_MEDIAN_ABLATION_SQL = """
SELECT id_hecho, score AS riesgo_sal, n, x[:n - 1] || [(SELECT middle FROM typical t WHERE t.n = r.n)] || x[n + 1:] AS x
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS n FROM pending WHERE score >= 0.70) r
"""

HIGH_RISK_CAUSES_SQL = f"""
WITH pending AS MATERIALIZED (FROM ({FOREST_SCORES_SQL}) WHERE riesgo_sal IS NULL),
typical AS (
    SELECT n, list(value ORDER BY value)[(count(*) + 1) // 2] AS middle
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS n, unnest(x) AS value FROM pending) GROUP BY n)
SELECT id_hecho, riesgo_sal,
       ['departamento', 'provincia', 'estrategia', 'cantidad_despachada', 'monto_total'][n] AS driver,
       score AS score_without
FROM ({sql.with_forest_score(_MEDIAN_ABLATION_SQL)})
QUALIFY row_number() OVER (PARTITION BY id_hecho ORDER BY score, n) = 1
"""


def explain_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing feature for each newly scored high-risk dispatch."""
    return analysis.explain_high_risk(
        read_stored_star(spark, data_dir), load_stored_model(spark, data_dir)
    )


def _read_labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled_facts(read_stored_star(spark, data_dir))

"""Risk score analysis: evaluation metrics, band migration and feature attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.labels import HIGH_RISK_THRESHOLD, risk_band
from supplymart.operators.quantiles import lower_median
from supplymart.plans.measures import MONEY_TYPE, SLA_DAYS, get_shipped_facts
from supplymart.risk.features import AMOUNTS, pending_features, with_categories
from supplymart.risk.model import RiskModel, probability_to_score
from supplymart.sources.scratch import materialize
from supplymart.sources.star import StarSchema


def alert_thresholds(star: StarSchema, service_days: int = SLA_DAYS) -> DataFrame:
    """Compute the confusion matrix, precision and recall using each stored score as an inclusive alert threshold.

    The unpartitioned windows process one row per distinct score, which the score's type limits to under 200,000 rows.
    """
    is_late = F.col("lead_time") > service_days
    cumulative_window = Window.orderBy(F.desc("threshold"))
    global_window = Window.partitionBy()
    true_pos = F.col("true_pos")
    return (
        get_shipped_facts(star, "riesgo_sal")
        .filter(F.col("riesgo_sal").isNotNull())
        .groupBy(F.col("riesgo_sal").alias("threshold"))
        .agg(F.count_if(is_late).alias("late"), F.count_if(~is_late).alias("punctual"))
        .select(
            "threshold",
            F.sum("late").over(cumulative_window).alias("true_pos"),
            F.sum("punctual").over(cumulative_window).alias("false_pos"),
            (
                F.sum("late").over(global_window)
                - F.sum("late").over(cumulative_window)
            ).alias("false_neg"),
            (
                F.sum("punctual").over(global_window)
                - F.sum("punctual").over(cumulative_window)
            ).alias("true_neg"),
        )
        .withColumn("precision", true_pos / (true_pos + F.col("false_pos")))
        .withColumn("recall", F.try_divide(true_pos, true_pos + F.col("false_neg")))
    )


def compute_band_migration(star: StarSchema, model: RiskModel) -> DataFrame:
    """Rescore all facts and summarize the transitions between risk bands. Stored scores are not modified."""
    facts = star.facts.select(
        "id_hecho", "id_ubicacion", "id_estrategia", *AMOUNTS, "riesgo_sal"
    )
    stored_score = F.col("riesgo_sal")
    new_score = probability_to_score(F.col("chance"))
    return (
        model.predict(with_categories(facts, star))
        .groupBy(
            F.coalesce(risk_band(stored_score), F.lit("SIN PUNTAJE")).alias(
                "banda_anterior"
            ),
            risk_band(new_score).alias("banda_nueva"),
        )
        .agg(
            F.count("*").alias("despachos"),
            F.sum(new_score - stored_score).cast("decimal(18,2)").alias("cambio_total"),
        )
    )


def explain_high_risk(star: StarSchema, model: RiskModel) -> DataFrame:
    """For each high-risk pending fact, find the feature that lowers the score most when replaced by its median."""
    pending = materialize(
        pending_features(star, model.encoders, model.categories), "features"
    )
    feature_names = pending.columns[1:]
    medians = dict(
        lower_median(
            pending.unpivot([], feature_names, "feature", "value"), ["feature"], "value"
        ).collect()
    )

    scored = model.predictor.predict(
        pending, [F.col(name) for name in feature_names], "chance"
    )
    high_risk = scored.withColumn(
        "riesgo_sal", probability_to_score(F.col("chance"))
    ).filter(F.col("riesgo_sal") >= HIGH_RISK_THRESHOLD)
    ablations = []
    for index, (label, ablated_feature) in enumerate(
        zip([*model.categories, *AMOUNTS], feature_names, strict=True)
    ):
        features = [
            F.lit(medians.get(name, 0.0)) if name == ablated_feature else F.col(name)
            for name in feature_names
        ]
        high_risk = model.predictor.predict(high_risk, features, f"chance_{index}")
        score = probability_to_score(F.col(f"chance_{index}"))
        ablations.append(
            F.struct(
                score.alias("score"),
                F.lit(index).alias("rank"),
                F.lit(label).alias("label"),
            )
        )
    top_contributor = F.least(*ablations)
    return high_risk.select(
        "id_hecho",
        "riesgo_sal",
        top_contributor["label"].alias("driver"),
        top_contributor["score"].alias("score_without"),
    )


def summarize_risk_by_department(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate scored dispatch counts and amounts by department and risk band. `facts` must include `scored_now`."""
    return (
        facts.filter(F.col("riesgo_sal").isNotNull())
        .groupBy(
            "id_ubicacion", risk_band(F.col("riesgo_sal")).alias("categoria_riesgo_sla")
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if("scored_now").alias("new"),
            F.sum("monto_total").alias("amount"),
        )
        .join(locations, "id_ubicacion")
        .groupBy("departamento", "categoria_riesgo_sla")
        .agg(
            F.sum("lines").alias("despachos"),
            F.sum("new").alias("scored_now"),
            F.sum("amount").cast(MONEY_TYPE).alias("monto_total"),
        )
    )

"""Dashboard KPIs.

Facts are pre-aggregated by dimension key before joining to a dimension. This reduces a hot key, such as a destination
with a third of all dispatches, to one row per task, and the join shuffle scales with the dimension, not the fact table.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.dates import year_month
from supplymart.functions.labels import risk_band
from supplymart.functions.numbers import exact_ratio
from supplymart.operators.columns import stack_cases
from supplymart.operators.joins import skew_aware_join
from supplymart.operators.ranking import top_k_join
from supplymart.plans.calendar import DATE_ROLES, PENDING_DATE_KEY, with_dates
from supplymart.plans.measures import (
    MONEY_TYPE,
    SLA_DAYS,
    filter_active,
    get_shipped_facts,
    sum_or_zero,
)
from supplymart.sources.star import StarSchema

_GEOGRAPHY_COLUMNS = ("departamento", "provincia", "distrito")


def lead_time_by_department(star: StarSchema) -> DataFrame:
    """Return shipped line count, amount and mean lead time (issue to exit) per department, by amount descending.

    Cancelled lines are excluded, so `total_pedidos_anulados` is 0; see `cancellations_by_place` for the actual counts.
    """
    destination_totals_df = (
        get_shipped_facts(star, "id_ubicacion", "monto_total")
        .groupBy("id_ubicacion")
        .agg(
            F.count("*").alias("lines"),
            F.sum("monto_total").alias("amount"),
            F.sum("lead_time").alias("days"),
        )
    )
    return (
        destination_totals_df.join(star.locations, "id_ubicacion")
        .groupBy("departamento")
        .agg(
            F.sum("lines").alias("total_despachos"),
            F.sum("amount").cast(MONEY_TYPE).alias("monto_total_distribuido"),
            exact_ratio(F.sum("days"), F.sum("lines"), "decimal(12,2)").alias(
                "lead_time_promedio_dias"
            ),
            F.lit(0).cast("bigint").alias("total_pedidos_anulados"),
        )
        .orderBy(F.desc_nulls_first("monto_total_distribuido"))
    )


def top_products(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top `k` programme and product combinations by units, including cancelled lines."""
    tiebreakers = map(F.asc_nulls_last, ("estrategia", "codigo_sismed", "producto"))
    return (
        _compute_product_totals(star)
        .orderBy(F.desc_nulls_first("unidades_totales"), *tiebreakers)
        .limit(k)
    )


def top_products_per_strategy(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top `k` products by units within each programme."""
    rank_window = Window.partitionBy("estrategia").orderBy(
        F.desc("unidades_totales"),
        F.asc_nulls_last("codigo_sismed"),
        F.asc_nulls_last("producto"),
    )
    return (
        _compute_product_totals(star)
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0))
                for name in ("unidades_totales", "inversion_total")
            }
        )
        .withColumn("posicion", F.row_number().over(rank_window))
        .filter(F.col("posicion") <= k)
        .select(
            "estrategia",
            "posicion",
            "codigo_sismed",
            "producto",
            "unidades_totales",
            "inversion_total",
        )
    )


def riskiest_dispatches(star: StarSchema, k: int = 20) -> DataFrame:
    """Return the top `k` dispatches by risk score, with their lot, shelf life and risk band."""
    line_cols = ("id_hecho", "nro_pecosa", "nro_lote", "producto")
    risk_cols = ("dias_vida_util_lote_emision", "riesgo_sal")
    scored_df = star.facts.filter(F.col("riesgo_sal").isNotNull()).join(
        _get_products(star), "id_producto"
    )
    locations_df = star.locations.select("id_ubicacion", "punto_destino")
    order_by = (F.desc("riesgo_sal"), "id_hecho")
    return top_k_join(
        scored_df.select("id_ubicacion", *line_cols, *risk_cols),
        locations_df,
        "id_ubicacion",
        order_by,
        k,
    ).select(
        *line_cols,
        "punto_destino",
        *risk_cols,
        risk_band(F.col("riesgo_sal")).alias("categoria_riesgo_sla"),
    )


def get_unreconciled_dispatches(star: StarSchema) -> DataFrame:
    """Return active dispatches pending reconciliation, with their issue date. The result is unsorted."""
    pending_df = filter_active(star.facts).filter(
        F.col("id_fecha_conciliacion") == PENDING_DATE_KEY
    )
    issue_date = F.col("fecha_emision_pecosa").alias("fecha_emision")
    return with_dates(pending_df, star.calendar, "emision_pecosa").select(
        "id_hecho",
        "nro_pecosa",
        "nro_cd",
        "responsable_coordinacion",
        issue_date,
        "monto_total",
    )


def pending_reconciliation(star: StarSchema) -> DataFrame:
    """Return unreconciled dispatches, oldest first. Also sorting by id lets a skewed date span multiple partitions."""
    return get_unreconciled_dispatches(star).orderBy("fecha_emision", "id_hecho")


def risk_distribution(star: StarSchema) -> DataFrame:
    """Return the count, share and amount of scored dispatches in each of the three risk bands."""
    return (
        star.facts.filter(F.col("riesgo_sal").isNotNull())
        .groupBy(risk_band(F.col("riesgo_sal")).alias("categoria_riesgo_sla"))
        .agg(F.count("*").alias("despachos"), F.sum("monto_total").alias("monto_total"))
        .withColumn(
            "proporcion",
            F.col("despachos") / F.sum("despachos").over(Window.partitionBy()),
        )
        .select("categoria_riesgo_sla", "despachos", "proporcion", "monto_total")
    )


def sla_compliance(star: StarSchema, service_days: int = SLA_DAYS) -> DataFrame:
    """Compute the on-time rate of shipped lines, overall and by four dimensions, in a single scan of the fact table."""
    breakdowns = {
        "departamento": (
            "id_ubicacion",
            star.locations.select("id_ubicacion", "departamento"),
        ),
        "producto": ("id_producto", star.products.select("id_producto", "codigo_siga")),
        "estrategia": (
            "id_estrategia",
            star.strategies.select("id_estrategia", "estrategia"),
        ),
        "mes": (
            "id_fecha_emision_pecosa",
            star.calendar.select("id_tiempo", year_month(F.col("fecha"))),
        ),
        "total": (
            "id_fecha_emision_pecosa",
            star.calendar.select("id_tiempo", F.lit("TOTAL")),
        ),
    }
    labels_df = functools.reduce(
        DataFrame.union,
        (
            dim_df.toDF("member_id", "miembro").withColumn("eje", F.lit(name))
            for name, (_, dim_df) in breakdowns.items()
        ),
    )
    return (
        get_shipped_facts(star, *dict.fromkeys(key for key, _ in breakdowns.values()))
        .select(
            "lead_time",
            stack_cases(
                "eje",
                {
                    name: {"member_id": F.col(key)}
                    for name, (key, _) in breakdowns.items()
                },
            ),
        )
        .groupBy("eje", "member_id")
        .agg(
            F.count("*").alias("despachos"),
            F.count_if(F.col("lead_time") <= service_days).alias("a_tiempo"),
        )
        .join(labels_df, ["eje", "member_id"], "left")
        .groupBy("eje", "miembro")
        .agg(F.sum("despachos").alias("despachos"), F.sum("a_tiempo").alias("a_tiempo"))
        .withColumn("cumplimiento", F.col("a_tiempo") / F.col("despachos"))
    )


def cancellations_by_place(star: StarSchema) -> DataFrame:
    """Roll up dispatches and cancellations by country (`nivel` 0), department (1), province (2) and district (3)."""
    destination_totals_df = star.facts.groupBy("id_ubicacion").agg(
        F.count("*").alias("despachos"),
        F.count_if("anulado").alias("anulados"),
        F.sum("monto_total").alias("monto_total"),
        F.sum(F.when(F.col("anulado"), F.col("monto_total"))).alias("monto_anulado"),
    )
    return (
        destination_totals_df.join(star.locations, "id_ubicacion")
        .rollup(*_GEOGRAPHY_COLUMNS)
        .agg(
            (len(_GEOGRAPHY_COLUMNS) - F.bit_count(F.grouping_id())).alias("nivel"),
            *(F.sum(name).alias(name) for name in ("despachos", "anulados")),
            *(
                sum_or_zero(name).cast(MONEY_TYPE).alias(name)
                for name in ("monto_total", "monto_anulado")
            ),
        )
        .select(
            "nivel",
            *_GEOGRAPHY_COLUMNS,
            "despachos",
            "anulados",
            "monto_total",
            "monto_anulado",
        )
    )


def build_dashboard_extract(star: StarSchema) -> DataFrame:
    """Denormalize the star schema into one wide table with all seven date roles. Facts with missing dates are kept."""
    location_cols = (
        "punto_destino",
        "departamento",
        "provincia",
        "latitud",
        "longitud",
    )
    measure_cols = ("anulado", "cantidad_despachada", "monto_total", "riesgo_sal")
    key_cols = [name for name in star.facts.columns if name.startswith("id_")]
    facts_df = star.facts.select(*key_cols, "nro_pecosa", *measure_cols)
    enriched_df = (
        skew_aware_join(
            facts_df,
            star.locations.select("id_ubicacion", *location_cols),
            "id_ubicacion",
        )
        .join(_get_products(star), "id_producto")
        .join(star.strategies, "id_estrategia")
    )
    date_cols = [f"fecha_{role}" for role in DATE_ROLES]
    return with_dates(enriched_df, star.calendar, *DATE_ROLES, how="left").select(
        "id_hecho",
        "nro_pecosa",
        "codigo_siga",
        "producto",
        *location_cols,
        "estrategia",
        *date_cols,
        *measure_cols,
    )


def _get_products(star: StarSchema) -> DataFrame:
    return star.products.withColumnRenamed("descripcion", "producto")


def _compute_product_totals(star: StarSchema) -> DataFrame:
    """Sum units and amount by programme and product display names, which several surrogate keys may share."""
    return (
        star.facts.groupBy("id_producto", "id_estrategia")
        .agg(
            F.sum("cantidad_despachada").alias("units"),
            F.sum("monto_total").alias("amount"),
        )
        .join(_get_products(star), "id_producto")
        .join(star.strategies, "id_estrategia")
        .groupBy("estrategia", "codigo_sismed", "producto")
        .agg(
            F.sum("units").alias("unidades_totales"),
            F.sum("amount").cast(MONEY_TYPE).alias("inversion_total"),
        )
    )

"""Warehouse operations reports: backlog, lead times and lots dispatched close to expiry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.dates import days_between, year_month
from supplymart.functions.labels import HIGH_RISK_THRESHOLD
from supplymart.functions.sketches import distinct_sketch, hash_for_sketch
from supplymart.operators.columns import stack_cases
from supplymart.operators.joins import skew_aware_join
from supplymart.plans.calendar import with_dates
from supplymart.plans.kpis import get_unreconciled_dispatches
from supplymart.plans.measures import (
    MONEY_TYPE,
    SLA_DAYS,
    filter_active,
    get_shipped_facts,
    sum_or_zero,
)
from supplymart.sources.scratch import materialize
from supplymart.sources.star import StarSchema

CRITICAL_SHELF_LIFE_DAYS = 180
# Inclusive upper bound, in days, of each age band except the last.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180, "181-365": 365}
OLDEST_AGE_BAND = "366+"
STAGES = {
    "pedido_emision": ("fecha_pedido", "fecha_emision_pecosa"),
    "emision_cargo": ("fecha_emision_pecosa", "fecha_cargo_pecosa"),
    "emision_salida": ("fecha_emision_pecosa", "fecha_salida_almacen"),
    "salida_conciliacion": ("fecha_salida_almacen", "fecha_conciliacion"),
}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def critical_lots(
    star: StarSchema, shelf_life_days: int = CRITICAL_SHELF_LIFE_DAYS
) -> DataFrame:
    """Summarise lines with a short shelf life or a high risk score by lot, including their destination count."""
    shelf_life = F.col("dias_vida_util_lote_emision")
    return (
        filter_active(star.facts)
        .filter(
            F.col("nro_lote").isNotNull()
            & (
                (shelf_life < shelf_life_days)
                | (F.col("riesgo_sal") >= HIGH_RISK_THRESHOLD)
            )
        )
        .join(star.products, "id_producto")
        .groupBy("codigo_siga", "nro_lote")
        .agg(
            F.count("*").alias("despachos"),
            F.count_if(shelf_life < 0).alias("vencidos"),
            F.count_distinct("id_ubicacion").alias("destinos"),
            sum_or_zero("cantidad_despachada").alias("unidades"),
            F.min(shelf_life).alias("vida_util_minima"),
            F.max("riesgo_sal").alias("riesgo_maximo"),
        )
    )


def reconciliation_ageing(star: StarSchema) -> DataFrame:
    """Summarise unreconciled dispatches by coordinator and age band, as of the mart's latest issue date."""
    issue_dates = with_dates(
        star.facts.select("id_fecha_emision_pecosa").distinct(),
        star.calendar,
        "emision_pecosa",
    )
    as_of_date = issue_dates.select(F.max("fecha_emision_pecosa")).scalar()
    bands = [
        F.when(F.col("age") <= max_age, band) for band, max_age in AGE_BANDS.items()
    ]
    return (
        get_unreconciled_dispatches(star)
        .withColumn("age", days_between("fecha_emision", as_of_date))
        .groupBy(
            "responsable_coordinacion",
            F.coalesce(*bands, F.lit(OLDEST_AGE_BAND)).alias("tramo"),
        )
        .agg(
            F.count("*").alias("despachos"),
            F.count_distinct("nro_pecosa").alias("pecosas"),
            sum_or_zero("monto_total").alias("monto_total"),
            F.min("fecha_emision").alias("fecha_mas_antigua"),
        )
    )


def stage_durations(star: StarSchema) -> DataFrame:
    """Summarise the days lines spent in each stage from order to reconciliation, by issue month."""
    issued_facts = with_dates(
        filter_active(star.facts), star.calendar, "emision_pecosa"
    )
    dated_facts = with_dates(
        issued_facts,
        star.calendar,
        "pedido",
        "cargo_pecosa",
        "salida_almacen",
        "conciliacion",
        how="left",
    )
    durations = {
        stage: {"days": days_between(start, end)}
        for stage, (start, end) in STAGES.items()
    }
    return (
        dated_facts.withColumn("mes", year_month(F.col("fecha_emision_pecosa")))
        .select("mes", stack_cases("etapa", durations))
        .filter(F.col("days").isNotNull())
        .groupBy("mes", "etapa")
        .agg(
            F.count("*").alias("despachos"),
            F.count_if(F.col("days") < 0).alias("negativos"),
            F.avg("days").alias("dias_promedio"),
            F.max("days").alias("dias_maximo"),
        )
    )


def daily_backlog(star: StarSchema, service_days: int = SLA_DAYS) -> DataFrame:
    """Compute open (issued but unshipped) lines, overdue lines and the open amount per programme and day.

    Lines are not exploded into one row per open day. Each contributes a positive delta when it enters the backlog
    and a negative delta when it ships, and a running sum of the deltas gives the daily balance.
    """
    issue_date = F.col("fecha_emision_pecosa")
    ship_date = F.col("fecha_salida_almacen")
    dated_facts = with_dates(filter_active(star.facts), star.calendar, "emision_pecosa")
    intervals = materialize(
        with_dates(dated_facts, star.calendar, "salida_almacen", how="left")
        .join(star.strategies, "id_estrategia")
        .groupBy("estrategia", issue_date, ship_date)
        .agg(F.count("*").alias("lines"), sum_or_zero("monto_total").alias("amount")),
        "stays",
    )

    overdue_date = F.date_add(issue_date, service_days + 1)
    spans = {"open": {"start": issue_date}, "overdue": {"start": overdue_date}}
    boundaries = {
        "start": {"fecha": F.col("start"), "sign": F.lit(1)},
        "end": {"fecha": ship_date, "sign": F.lit(-1)},
    }
    is_open = F.col("span") == "open"
    deltas = (
        intervals.select("*", stack_cases("span", spans))
        .filter(ship_date.isNull() | (ship_date > F.col("start")))
        .select("*", stack_cases("edge", boundaries))
        .select(
            "estrategia",
            "fecha",
            F.when(is_open, F.col("sign") * F.col("lines")).alias("abiertos"),
            F.when(~is_open, F.col("sign") * F.col("lines")).alias("fuera_de_plazo"),
            F.when(is_open, F.col("sign") * F.col("amount"))
            .cast(MONEY_TYPE)
            .alias("monto_abierto"),
        )
    )

    start_date, end_date = (
        F.lit(day).cast("date")
        for day in intervals.agg(F.min(issue_date), F.max(issue_date)).first()
    )
    date_spine = (
        intervals.select("estrategia")
        .distinct()
        .withColumn("fecha", F.explode(F.sequence(start_date, end_date)))
    )
    metrics = ("abiertos", "fuera_de_plazo", "monto_abierto")
    running_window = Window.partitionBy("estrategia").orderBy("fecha")
    return (
        deltas.filter(F.col("fecha") <= end_date)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("estrategia", "fecha")
        .agg(*(sum_or_zero(name).alias(name) for name in metrics))
        .withColumns({name: F.sum(name).over(running_window) for name in metrics})
        .withColumn("monto_abierto", F.col("monto_abierto").cast(MONEY_TYPE))
    )


def lead_time_percentiles(star: StarSchema, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of issue-to-shipment days per department and programme, with rank error 1/`accuracy`."""
    shipped_facts = get_shipped_facts(star, "id_ubicacion", "id_estrategia")
    estimates = F.percentile_approx("lead_time", list(PERCENTILES.values()), accuracy)
    return (
        skew_aware_join(
            shipped_facts,
            star.locations.select("id_ubicacion", "departamento"),
            "id_ubicacion",
        )
        .join(star.strategies, "id_estrategia")
        .groupBy("departamento", "estrategia")
        .agg(
            F.count("*").alias("despachos"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def distinct_reach(star: StarSchema) -> DataFrame:
    """Estimate distinct vouchers and destinations per programme, by month, by year and in total.

    HyperLogLog sketches are built once at monthly grain, then merged for the longer periods.
    """
    sketch_columns = {"pecosas": "nro_pecosa", "destinos": "id_ubicacion"}
    month = F.col("month")
    return (
        with_dates(filter_active(star.facts), star.calendar, "emision_pecosa")
        .withColumns(
            {
                name: hash_for_sketch(F.col(source))
                for name, source in sketch_columns.items()
            }
        )
        .groupBy(
            "id_estrategia", F.trunc("fecha_emision_pecosa", "month").alias("month")
        )
        .agg(
            F.count("*").alias("despachos"),
            *(distinct_sketch(F.col(name)).alias(name) for name in sketch_columns),
        )
        .join(star.strategies, "id_estrategia")
        .withColumn("month", year_month(month))
        .withColumn(
            "periodo",
            F.explode(F.array(month, F.substring_index(month, "-", 1), F.lit("TOTAL"))),
        )
        .groupBy("estrategia", "periodo")
        .agg(
            F.sum("despachos").alias("despachos"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )

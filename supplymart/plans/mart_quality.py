"""Data quality checks for the mart: constraint violations, duplicate facts, incorrect totals and price outliers."""

import functools
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.operators.constraints import find_violations
from supplymart.operators.joins import skew_aware_join
from supplymart.operators.quantiles import lower_median
from supplymart.plans.dispatch_mart import CONSTRAINTS
from supplymart.plans.measures import MONEY_TYPE, filter_active, sum_or_zero
from supplymart.schemas import DISPATCH_FACT
from supplymart.sources.literals import create_literal_df
from supplymart.sources.scratch import materialize
from supplymart.sources.star import StarSchema

_CONSTRAINT_KEY = ["table_name", "column_name", "rule"]


def find_constraint_violations(star: StarSchema) -> DataFrame:
    """Return table_name, column_name, rule and row_id for every constraint violation in the mart."""
    table_violations = (
        find_violations(star.read(name), constraints, star.read).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, constraints in CONSTRAINTS.items()
    )
    return functools.reduce(DataFrame.union, table_violations)


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Return the violation count and first violating row id per declared constraint, including those that pass."""
    declared = [
        (name, *constraint)
        for name, constraints in CONSTRAINTS.items()
        for constraint in constraints.listed()
    ]
    counts = violations.groupBy(_CONSTRAINT_KEY).agg(
        F.sum("rows").alias("violations"), F.min("row_id").alias("first_id")
    )
    declared_df = create_literal_df(
        violations.sparkSession,
        declared,
        "table_name string, column_name string, rule string",
    )
    return declared_df.join(counts, _CONSTRAINT_KEY, "left").fillna({"violations": 0})


def doubled_facts(star: StarSchema) -> DataFrame:
    """Find lines loaded under multiple ids, and the amount by which the duplicates inflate the totals.

    Facts are duplicates if they match on every column except id and risk score.
    """
    dedup_columns = [
        name for name in DISPATCH_FACT if name not in ("id_hecho", "riesgo_sal")
    ]
    excess_amount = ((F.col("copies") - 1) * F.col("monto_total")).cast(MONEY_TYPE)
    return (
        star.facts.groupBy(*dedup_columns)
        .agg(F.min("id_hecho").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            "first_id",
            "nro_pecosa",
            "id_producto",
            "nro_lote",
            "copies",
            excess_amount.alias("monto_duplicado"),
        )
    )


def discrepancy_exposure(
    star: StarSchema, tolerance: Decimal = Decimal("1.00")
) -> DataFrame:
    """Sum the overstated (`exceso`) and understated (`defecto`) amounts per programme and coordinator."""
    expected = F.round(F.col("cantidad_despachada") * F.col("precio_unitario"), 2)
    difference = F.coalesce("monto_total", F.lit(0)) - F.coalesce(expected, F.lit(0))
    return (
        filter_active(star.facts)
        .groupBy("id_estrategia", "responsable_coordinacion")
        .agg(
            F.count("*").alias("despachos"),
            F.count_if(F.abs(difference) > tolerance).alias("discrepancias"),
            F.sum(F.when(difference > tolerance, difference)).alias("exceso"),
            F.sum(F.when(difference < -tolerance, -difference)).alias("defecto"),
        )
        .join(star.strategies, "id_estrategia", "left")
        .groupBy("estrategia", "responsable_coordinacion")
        .agg(
            *(F.sum(name).alias(name) for name in ("despachos", "discrepancias")),
            *(
                sum_or_zero(name).cast("decimal(30,2)").alias(name)
                for name in ("exceso", "defecto")
            ),
        )
    )


def price_outliers(star: StarSchema, factor: Decimal = Decimal(3)) -> DataFrame:
    """Find facts priced over `factor` times above or below their product's median. The totals audit misses these."""
    price = F.col("precio_unitario")
    median = F.col("precio_mediano")
    priced_facts = star.facts.filter(price > 0).select("id_hecho", "id_producto", price)
    codes = star.products.select("id_producto", "codigo_siga").filter(
        F.col("codigo_siga").isNotNull()
    )
    price_counts = (
        priced_facts.groupBy("id_producto", price).count().join(codes, "id_producto")
    )
    medians = lower_median(
        price_counts, ["codigo_siga"], "precio_unitario", weight="count"
    )
    median_lookup = materialize(
        codes.join(medians, "codigo_siga").withColumnRenamed(
            "median", "precio_mediano"
        ),
        "medians",
    )
    direction = F.when(price > median * factor, "ALTO").when(
        price * factor < median, "BAJO"
    )
    return (
        skew_aware_join(priced_facts, median_lookup, "id_producto")
        .select("id_hecho", "codigo_siga", price, median, direction.alias("direccion"))
        .filter(F.col("direccion").isNotNull())
    )

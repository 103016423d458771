"""Profile raw text columns. Values are cleaned first, so padding is ignored and blank strings count as null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.dates import parse_date
from supplymart.functions.numbers import exact_ratio, parse_number
from supplymart.functions.sketches import distinct_sketch, hash_for_sketch
from supplymart.functions.text import clean
from supplymart.sources.scratch import materialize

TYPE_INFERENCE_PERCENT = 95
NUM_EXAMPLES = 3


def _unpivot(df: DataFrame, columns: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot to one row per cell. Columns are identified by `position`, cheaper to hash and shuffle than a name."""
    values = F.array(*(F.col(f"`{name}`").cast("string") for name in columns))
    unpivoted_df = df.select(
        *id_columns, F.posexplode(values).alias("position", "value")
    )
    return unpivoted_df.withColumn("value", clean("value"))


def _column_name(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), F.col("position")).alias("columna")


def _count_cells_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _percent(numerator: str, denominator: str) -> Column:
    return exact_ratio(
        F.col(numerator) * 100, F.greatest(denominator, F.lit(1)), "decimal(5,2)"
    )


def _fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Ensure that every column has a stats row, filled with zeros if the input was empty."""
    positions_df = stats_df.sparkSession.range(0, len(columns), 1, 1).select(
        F.col("id").cast("int").alias("position")
    )
    return positions_df.join(stats_df, "position", "left").fillna(0)


def profile_columns(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Return each column's inferred type, null count and rate, exact distinct count and first values by `order_by`.

    Cells are first aggregated into value counts, so each distinct value is shuffled once per task and parsed once.
    """
    value = F.col("value")
    grouped = _unpivot(df, columns, order_by).groupBy("position", "value")
    counts = materialize(
        grouped.agg(F.count("*").alias("count"), F.min(order_by).alias("first_seen")),
        "column-values",
    )

    stats_df = counts.groupBy("position").agg(
        F.sum("count").alias("filas"),
        _count_cells_where(value.isNull()).alias("vacios"),
        F.count(value).alias("valores_unicos"),
        _count_cells_where(parse_number(value).isNotNull()).alias("numbers"),
        _count_cells_where(parse_date(value).isNotNull()).alias("dates"),
    )
    # Spark applies the rank limit within each task, before shuffling a column's values to one partition.
    examples_df = (
        counts.filter(value.isNotNull())
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("position").orderBy("first_seen", "value")
            ),
        )
        .filter(F.col("rank") <= NUM_EXAMPLES)
        .groupBy("position")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("rank", "value")))["value"], " | "
            ).alias("ejemplos")
        )
    )
    non_null_count = F.col("filas") - F.col("vacios")
    inferred_type = (
        F.when(non_null_count == 0, "SIN_DATOS (100% vacío)")
        .when(
            F.col("numbers") * 100 >= non_null_count * TYPE_INFERENCE_PERCENT,
            "NUMERICO",
        )
        .when(F.col("dates") * 100 >= non_null_count * TYPE_INFERENCE_PERCENT, "FECHA")
        .otherwise("TEXTO")
    )
    return _fill_missing_column_stats(
        stats_df.join(examples_df, "position", "left"), columns
    ).select(
        _column_name(columns),
        inferred_type.alias("tipo_probable"),
        "vacios",
        _percent("vacios", "filas").alias("pct_vacios"),
        "valores_unicos",
        "ejemplos",
    )


def profile_drift(
    df: DataFrame, columns: Sequence[str], period_column: str
) -> DataFrame:
    """Return null and distinct counts per period and column, with the null rate change since the previous period."""
    previous_null_pct = F.lag("pct_vacios").over(
        Window.partitionBy("position").orderBy(period_column)
    )
    return (
        _unpivot(df, columns, period_column)
        .groupBy(period_column, "position", "value")
        .count()
        .groupBy(period_column, "position")
        .agg(
            F.sum("count").alias("filas"),
            _count_cells_where(F.col("value").isNull()).alias("vacios"),
            F.count("value").alias("valores_unicos"),
        )
        .withColumn("pct_vacios", _percent("vacios", "filas"))
        .withColumn(
            "cambio_pct", (F.col("pct_vacios") - previous_null_pct).cast("decimal(5,2)")
        )
        .select(
            period_column,
            _column_name(columns),
            "filas",
            "vacios",
            "valores_unicos",
            "pct_vacios",
            "cambio_pct",
        )
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact null count and approximate distinct count.

    Only one HyperLogLog sketch per task and column is shuffled.
    """
    hashed_df = _unpivot(df, columns).withColumn(
        "value", hash_for_sketch(F.col("value"))
    )
    stats_df = hashed_df.groupBy("position").agg(
        F.count_if(F.col("value").isNull()).alias("vacios"),
        F.hll_sketch_estimate(distinct_sketch(F.col("value"))).alias("valores_unicos"),
    )
    return _fill_missing_column_stats(stats_df, columns).select(
        _column_name(columns), "vacios", "valores_unicos"
    )

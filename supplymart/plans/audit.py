"""Totals audit: check that each line's total equals its quantity times its unit price.

The audit reads raw strings and treats unparseable values as 0, so a missing total shows up as a discrepancy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.dates import parse_date
from supplymart.functions.numbers import number_or_zero, to_hundredths
from supplymart.functions.text import clean
from supplymart.operators.columns import compute_once, resolve_column

TOLERANCE = 1.0
AUDITED_FIELDS = ("cantidades", "precio_unitario", "total")


def with_differences(lines_df: DataFrame) -> DataFrame:
    """Add `total_calculado` (quantity times price) and `diferencia` (stated total minus calculated total)."""
    cleaned_cols = {
        f"_{name}": clean(resolve_column(lines_df, name)) for name in AUDITED_FIELDS
    }
    quantity, price, total = (number_or_zero(F.col(name)) for name in cleaned_cols)
    calculated_df = lines_df.withColumns(cleaned_cols).withColumn(
        "total_calculado", to_hundredths(quantity * price)
    )
    return compute_once(
        calculated_df, diferencia=to_hundredths(total - F.col("total_calculado"))
    ).drop(*cleaned_cols)


def find_discrepancies(lines_df: DataFrame, threshold: float = TOLERANCE) -> DataFrame:
    """Return lines whose absolute difference exceeds the threshold, with all input columns and both computed ones."""
    return with_differences(lines_df).filter(is_flagged(threshold))


def summarize_discrepancies(
    lines_df: DataFrame, threshold: float = TOLERANCE
) -> DataFrame:
    """Return one row with the line count and the count, percentage, and max and mean difference of flagged lines."""
    flagged_diff = _flagged_abs_difference(threshold)
    return with_differences(lines_df).agg(
        F.count("*").alias("total_filas"),
        F.count(flagged_diff).alias("total_discrepancias"),
        F.coalesce(
            F.try_divide(F.count(flagged_diff) * 100.0, F.count("*")), F.lit(0.0)
        ).alias("pct_discrepancias"),
        F.max(flagged_diff).alias("diferencia_maxima"),
        F.avg(flagged_diff).alias("diferencia_promedio"),
    )


def compute_daily_totals(
    lines_df: DataFrame, threshold: float = TOLERANCE
) -> DataFrame:
    """Return total and flagged line counts and the max flagged difference per issue date. Supports streaming input."""
    flagged_diff = _flagged_abs_difference(threshold)
    issue_date = parse_date(clean(resolve_column(lines_df, "fec_emision_pecosa")))
    return (
        with_differences(lines_df)
        .groupBy(issue_date.alias("fecha_emision"))
        .agg(
            F.count("*").alias("total_filas"),
            F.count(flagged_diff).alias("total_discrepancias"),
            F.max(flagged_diff).alias("diferencia_maxima"),
        )
    )


def is_flagged(threshold: float = TOLERANCE) -> Column:
    """Return whether the absolute difference exceeds the threshold. Applies to the output of `with_differences`."""
    return F.abs("diferencia") > threshold


def _flagged_abs_difference(threshold: float) -> Column:
    """Return the absolute difference for flagged lines and null otherwise."""
    return F.when(is_flagged(threshold), F.abs("diferencia"))

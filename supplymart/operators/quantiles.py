"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.operators.joins import skew_aware_join
from supplymart.sources.scratch import materialize

_BANDS_PER_DOUBLING = 1024


def lower_median(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return each key's lower `median`: the value at position ceil(n/2) of its n non-null values in ascending order.

    `weight` optionally names a column of frequency weights. To avoid sorting entire groups, a histogram with narrow
    logarithmic bins locates the bin containing the median, and only that bin's distinct values are sorted.
    """
    value = F.col(value_column).cast("double")
    log_bin = F.floor(F.log2(F.nullif(F.abs(value), F.lit(0.0))) * _BANDS_PER_DOUBLING)
    bin_columns = ["_sign", "_band"]
    value_counts_df = materialize(
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
        .withColumns(
            {
                "_sign": F.signum(value),
                "_band": F.signum(value) * F.coalesce(log_bin, F.lit(0)),
            }
        ),
        "value-counts",
    )

    key_window = Window.partitionBy(*keys)
    median_rank = F.shiftright(F.sum("_count").over(key_window) + 1, 1)
    lower_bins_count = F.sum("_count").over(key_window.orderBy(*bin_columns)) - F.col(
        "_count"
    )
    median_bins_df = (
        value_counts_df.groupBy(*keys, *bin_columns)
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_position", median_rank - lower_bins_count)
        .filter(F.col("_position").between(1, F.col("_count")))
        .drop("_count")
    )
    return (
        skew_aware_join(
            value_counts_df, median_bins_df, [*keys, *bin_columns], nulls_match=True
        )
        .withColumn("_reached", F.sum("_count").over(key_window.orderBy(value_column)))
        .filter(F.col("_reached") >= F.col("_position"))
        .groupBy(*keys)
        .agg(F.min(value_column).alias("median"))
    )

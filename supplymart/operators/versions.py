"""Deduplicate and compare record versions per key in arrival order. Null keys are treated as equal."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 100_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, preserving null values. `aggregates` are computed over all rows of the key."""
    return _select_one_per_key(df, keys, order_by, F.max_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the earliest row per key, preserving null values. `aggregates` are computed over all rows of the key."""
    return _select_one_per_key(df, keys, order_by, F.min_by, aggregates)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Use an aggregate rather than a window: partial aggregation reduces a hot key to one row per task before shuffling.
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    selected_row = select_fn(F.struct(*value_cols), F.struct(*order_by)).alias(
        "_chosen"
    )
    grouped_df = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped_df.select(*keys, "_chosen.*", *aggregates)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add `previous`, a struct of the non-key columns of the preceding row per key; null for a key's first row.

    The last `order_by` column must be the row's unique position in its feed. To avoid processing a hot key in a single
    task, its history is split into slices of at most `slice_rows` positions. Only the first and last row of each slice
    enter the window that spans slices.
    """
    *period_cols, position_col = order_by
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    is_interior_row = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior_row, F.col("_slice"))
    ).orderBy(*order_by)
    return (
        df.withColumn(
            "_slice", F.struct(*period_cols, F.floor(F.col(position_col) / slice_rows))
        )
        .withColumns(
            {
                "previous": F.lag(value_struct).over(slice_window),
                "_next": F.lead(position_col).over(slice_window),
            }
        )
        .withColumn(
            "previous",
            F.coalesce("previous", F.lag(value_struct).over(boundary_window)),
        )
        .drop("_slice", "_next")
    )

"""Merge inserts and updates into a table. Key comparisons are null-safe, so replays are idempotent."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.operators.columns import conform_to_schema
from supplymart.operators.joins import skew_aware_join
from supplymart.operators.keys import get_max_id, with_new_ids, with_sequential_ids
from supplymart.operators.sizing import can_broadcast
from supplymart.operators.versions import earliest_per_key
from supplymart.schemas import TableSchema, primary_key


@dataclass(frozen=True)
class Dimension:
    """An insert-only (SCD Type 0) dimension.

    A source row identifies a member if the first column in `keys` is not null. If `cohort` is set, new members get
    sequential ids ordered by those columns.
    """

    name: str
    layout: TableSchema
    keys: tuple[str, ...]
    cohort: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        """The name of the surrogate key column."""
        return primary_key(self.layout)


def find_new_members(
    dim: Dimension,
    target_df: DataFrame,
    source_df: DataFrame,
    order_by: Sequence[str],
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return the earliest source row of each member missing from `target_df`, with a new surrogate key.

    Attributes come from the source columns of the same name, or are null if there is no such column. Ids referenced by
    `facts` count as used even without a dimension row, so orphaned facts never get linked to an unrelated new member.
    """
    source_columns = [
        name
        for name in dim.layout
        if name in source_df.columns and name not in order_by
    ]
    candidates_df = source_df.select(*source_columns, *order_by).filter(
        F.col(dim.keys[0]).isNotNull()
    )
    # Deduplication needs a sort. Most rows match existing members, so drop those first if it takes no shuffle.
    if can_broadcast(target_df.select(*dim.keys).distinct()):
        new_df = earliest_per_key(
            anti_join(candidates_df, target_df, dim.keys), dim.keys, order_by
        )
    else:
        new_df = anti_join(
            earliest_per_key(candidates_df, dim.keys, order_by),
            target_df,
            dim.keys,
            hot_keys=(),
        )
    used_ids_df = (
        target_df
        if facts is None
        else target_df.select(dim.id_column).union(facts.select(dim.id_column))
    )
    max_id = get_max_id(used_ids_df, dim.id_column)
    if dim.cohort:
        with_ids_df = with_sequential_ids(
            new_df, dim.id_column, dim.keys, max_id, dim.cohort
        )
    else:
        with_ids_df = with_new_ids(new_df, dim.id_column, dim.keys, max_id)
    return conform_to_schema(with_ids_df, dim.layout)


def detect_changes(
    previous_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new and modified rows of `current_df`, with `change` set to "inserted" or "updated".

    Both inputs must have one row per key.
    """
    values = F.struct(*(name for name in current_df.columns if name not in keys))
    previous_values_df = previous_df.select(*keys, values.alias("_before"))
    joined_df = skew_aware_join(
        current_df, previous_values_df, keys, "left", nulls_match=True, hot_keys=()
    )
    change_type = F.when(F.col("_before").isNull(), "inserted").when(
        F.col("_before") != values, "updated"
    )
    return joined_df.select(*current_df.columns, change_type.alias("change")).filter(
        F.col("change").isNotNull()
    )


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Iterable[int] | None = None,
) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`, using null-safe equality."""
    right_keys_df = right.select(*keys).distinct()
    return skew_aware_join(
        left, right_keys_df, keys, "left_semi", nulls_match=True, hot_keys=hot_keys
    )


def anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Iterable[int] | None = None,
) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`, using null-safe equality."""
    right_keys_df = right.select(*keys).distinct()
    return skew_aware_join(
        left, right_keys_df, keys, "left_anti", nulls_match=True, hot_keys=hot_keys
    )


def filter_to_key_range(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter `df` to the range of `column` in `reference_df`, keeping nulls only if `reference_df` has any.

    Literal bounds enable data skipping based on Parquet statistics.
    """
    min_value, max_value, has_null = reference_df.agg(
        F.min(column), F.max(column), F.bool_or(F.isnull(column))
    ).first()
    in_range = F.col(column).between(F.lit(min_value), F.lit(max_value))
    return df.filter(in_range | F.isnull(column) if has_null else in_range)


def cluster_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by their unique keys so that each output file covers a narrow key range."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def overwrite_columns(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows of `target_df` with the non-key columns of `updates_df`, including null values.

    Both inputs must have one row per key.
    """
    columns = [name for name in updates_df.columns if name not in keys]
    packed_updates_df = updates_df.select(*keys, F.struct(*columns).alias("_change"))
    update = F.col("_change")
    return (
        skew_aware_join(
            target_df, packed_updates_df, keys, "left", nulls_match=True, hot_keys=()
        )
        .withColumns(
            {
                name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
                for name in columns
            }
        )
        .select(*target_df.columns)
    )

"""Generate surrogate keys without a global sort.

Rows are numbered within hash buckets of their natural key, which must be unique. Ids therefore depend only on the data,
not on partitioning, and are deterministic across task retries and job restarts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16384


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))


def get_max_id(df: DataFrame, id_column: str) -> Column:
    """Return the maximum id as a scalar subquery, or 0 if the table is empty or contains only placeholder rows."""
    return df.select(F.greatest(F.max(id_column), F.lit(0))).scalar()


def with_new_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], id_offset: Column
) -> DataFrame:
    """Assign unique ids above `id_offset` in one pass. Ids are interleaved by bucket, so uneven buckets leave gaps."""
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy(_bucket(keys)).orderBy(*keys))
        .cast("bigint")
        - 1
    )
    return df.withColumn("_turn", index_in_bucket).select(
        (id_offset + F.col("_turn") * BUCKETS + _bucket(keys) + 1).alias(id_column),
        *df.columns
    )


def with_sequential_ids(
    df: DataFrame,
    id_column: str,
    keys: Sequence[str],
    id_offset: Column,
    cohort_columns: Sequence[str],
) -> DataFrame:
    """Assign consecutive ids starting at `id_offset` + 1, at the cost of a second pass to count each bucket.

    `cohort_columns` must be non-null and low-cardinality, such as a drop date. Earlier cohorts get smaller ids.
    """
    group_keys = [*cohort_columns, "_bucket"]
    bucketed_df = df.withColumn("_bucket", _bucket(keys))
    prior_rows = F.sum("count").over(Window.orderBy(*group_keys)) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(*group_keys)
        .count()
        .select(*group_keys, (id_offset + prior_rows).alias("_offset"))
    )
    return (
        bucketed_df.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*group_keys).orderBy(*keys))
        )
        .join(offsets_df, group_keys)
        .select((F.col("_offset") + F.col("_rank")).alias(id_column), *df.columns)
    )


def with_stored_id(
    current_df: DataFrame, previous_df: DataFrame, id_column: str
) -> DataFrame:
    """Add `stored_id` after the id column: the id for rows that existed before the load, and null for new rows."""
    stored_id = F.when(
        F.col(id_column) <= get_max_id(previous_df, id_column), F.col(id_column)
    )
    return current_df.select(
        id_column, stored_id.alias("stored_id"), *current_df.drop(id_column).columns
    )

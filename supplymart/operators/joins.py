"""Skew-aware joins from large tables to dimension and lookup tables."""

import functools
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.operators.sizing import can_broadcast

HOT_KEY_THRESHOLD = 0.01
SALT = "_salt"


class HotKeys:
    """Hashes of the values whose share of rows exceeds HOT_KEY_THRESHOLD for any of the given join keys.

    Hot keys are detected lazily, in a single pass. A chain of joins can share one instance built from its input,
    whereas detecting them per join would recompute all upstream shuffles.
    """

    def __init__(self, df: DataFrame, *keys: str | Sequence[str]) -> None:
        self._hashed = df.select(
            *(
                F.xxhash64(*_key_columns(key)).alias(f"key{i}")
                for i, key in enumerate(keys)
            )
        )

    @functools.cached_property
    def _hashes(self) -> list[int]:
        return sorted(
            set().union(
                *self._hashed.freqItems(self._hashed.columns, HOT_KEY_THRESHOLD).first()
            )
        )

    def __iter__(self) -> Iterator[int]:
        return iter(self._hashes)


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    hot_keys: Iterable[int] | None = None,
    salt_by: Sequence[str] = ("*",),
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join to `right`, which should have few rows per join key.

    If `right` is within the broadcast threshold, it is broadcast to avoid a shuffle. Otherwise both sides are shuffled
    and, unless `left` is small, hot keys are salted across all partitions. Adaptive query execution alone is not
    enough: it does not split a skewed join when either side comes directly from an aggregation.

    Hot keys are detected in `left` unless `hot_keys` is given; pass `()` if the key is unique. The salt is a hash of
    `salt_by`, so identical rows get the same salt and should be aggregated into counts first.
    """
    keys = _key_columns(on)
    if can_broadcast(right):
        return _equi_join(left, F.broadcast(right), keys, how, nulls_match)
    if not can_broadcast(left) and (
        hot_hashes := list(HotKeys(left, keys) if hot_keys is None else hot_keys)
    ):
        left, right = salt_hot_keys(left, right, keys, hot_hashes, F.hash(*salt_by))
        keys = [*keys, SALT]
    # Hint a sort-merge join so that Spark does not broadcast a side whose size estimate ignores a pending explode.
    return _equi_join(left, right.hint("merge"), keys, how, nulls_match).drop(SALT)


def lookup(
    df: DataFrame,
    dimension_df: DataFrame,
    on: Mapping[str, str],
    id_column: str,
    default: int | None = None,
    hot_keys: Iterable[int] | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each row by natural key lookup, preserving the row count.

    `on` maps columns of `df` to columns of `dimension_df`. If several members match, the smallest id is used. Rows
    with no match or a null key column get `default`.
    """
    natural_key = [
        F.col(dimension_column).alias(source_column)
        for source_column, dimension_column in on.items()
    ]
    lookup_df = dimension_df.groupBy(*natural_key).agg(
        F.min(id_column).alias(id_column)
    )
    joined_df = skew_aware_join(df, lookup_df, list(on), "left", hot_keys=hot_keys)
    return joined_df if default is None else joined_df.fillna({id_column: default})


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Iterable[int],
    salt_expr: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add SALT to both sides. Hot-key rows are spread by `salt_expr` in `left` and replicated per salt in `right`."""
    dtypes = dict(left.dtypes)
    is_hot = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in keys)).isin(
        list(hot_keys)
    )
    num_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.withColumn(
            SALT, F.when(is_hot, F.pmod(salt_expr, F.lit(num_salts))).otherwise(0)
        ),
        right.withColumn(
            SALT,
            F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
        ),
    )


def _key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, keys, how)
    aliases = {key: f"_member_{key}" for key in keys}
    condition = functools.reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )

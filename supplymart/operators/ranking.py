"""Top-k join that avoids joining the full input where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from supplymart.operators.joins import skew_aware_join
from supplymart.operators.sizing import can_broadcast
from supplymart.sources.scratch import materialize

_CANDIDATE_MULTIPLIER = 50


def top_k_join(
    df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top `k` rows of an inner join. `order_by` must depend only on `df` and produce no ties.

    If the dimension is too large to broadcast, the top-ranked candidates are joined first. When that yields at least
    `k` matches, the large shuffle is avoided; otherwise this falls back to joining all rows.
    """
    if not can_broadcast(dim_df):
        candidates_df = materialize(
            df.orderBy(*order_by).limit(k * _CANDIDATE_MULTIPLIER), "leaders"
        )
        matched_df = materialize(candidates_df.join(dim_df, join_key), "leaders")
        if matched_df.count() >= k:
            return matched_df.orderBy(*order_by).limit(k)
    return skew_aware_join(df, dim_df, join_key).orderBy(*order_by).limit(k)

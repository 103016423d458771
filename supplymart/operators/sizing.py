"""Size-based broadcast and repartitioning decisions. These use Spark's plan statistics and do not trigger a job."""

import re

from pyspark.sql import Column, DataFrame

_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
_MIN_REPARTITION_BYTES = 96 * 2**10
# Typical row group size. A Parquet file can only be split across tasks at row group boundaries.
_ROW_GROUP_BYTES = 32 * 2**20


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", df.sparkSession.conf.get(conf_key).strip().lower()
    ).groups()
    return int(amount) * _BYTES_PER_UNIT[unit]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate. It is close for scans, far too high after a join, and ignores `explode`."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def rebalance(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Repartition evenly before expensive per-row work.

    Small inputs get exactly one partition per core, because adaptive query execution would otherwise coalesce them.
    """
    return (
        df.repartition(*cols)
        if _saturates_cluster(df)
        else df.repartition(_get_default_parallelism(df), *cols)
    )


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Rebalance a scan with fewer files than cores, unless it saturates the cluster or is too small to benefit."""
    if _saturates_cluster(df) or estimate_size_bytes(df) < _MIN_REPARTITION_BYTES:
        return df
    return (
        rebalance(df, *cols)
        if len(df.inputFiles()) < _get_default_parallelism(df)
        else df
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _saturates_cluster(df: DataFrame) -> bool:
    return estimate_size_bytes(df) >= _get_default_parallelism(df) * _ROW_GROUP_BYTES

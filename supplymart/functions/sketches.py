"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_LOG_REGISTERS = 14


def hash_for_sketch(value: Column) -> Column:
    """Hash a value, preserving nulls, so sketches accept any type and count '' (which they would otherwise ignore)."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(hashed: Column) -> Column:
    """Aggregate the non-null results of `hash_for_sketch` into a HyperLogLog sketch."""
    return F.hll_sketch_agg(hashed, _LOG_REGISTERS)

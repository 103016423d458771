"""Deduplication of wide rows, where `distinct` and `subtract` would hold an entire partition in memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.operators.sizing import estimate_size_bytes

# Measured as Parquet size. The same rows take roughly 10-20x as much space in task memory.
_COMPARED_BYTES_PER_TASK = 8 * 2**20


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `incoming_df` that are not in `existing_df`, using null-safe comparison.

    Both inputs must be file scans with the same columns. Row hashes are checked first: if all are unique, there are no
    duplicates and `incoming_df` is returned unchanged. Otherwise full rows are compared, with the partition count
    scaled to the input size.
    """
    row = F.struct("*").alias("row")
    combined_df = incoming_df.select(row, F.lit(False).alias("seen")).union(
        existing_df.select(row, F.lit(True))
    )
    if (
        combined_df.groupBy(F.xxhash64("row"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return incoming_df
    num_tasks = (
        estimate_size_bytes(incoming_df) + estimate_size_bytes(existing_df)
    ) // _COMPARED_BYTES_PER_TASK + 1
    deduplicated_df = (
        combined_df.repartition(num_tasks, "row")
        .groupBy("row")
        .agg(F.bool_or("seen").alias("seen"))
    )
    return deduplicated_df.filter(~F.col("seen")).select("row.*")

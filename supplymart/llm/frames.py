"""Shared helpers for operators that process document DataFrames."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**19

# Per-row overhead added to the text size, which caps the number of rows per slice when texts are very short.
_ROW_BYTES = 512


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to BATCH_BYTES, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap, and the default limit is 64 MB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or BATCH_BYTES)


def replace_invalid_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark and Parquet accept such bytes, but Arrow does not."""
    return F.make_valid_utf8(text.cast("string"))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about `slice_bytes` to keep intermediate arrays small."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice at a time, producing one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return apply_to_slices(text.cast("string"))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def document_key() -> Column:
    """Build a non-null equi-join key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def sample_stratified(
    df: DataFrame, key: str, stratum_size: Column, limit: int
) -> DataFrame:
    """Sample up to `limit` rows evenly across strata by hashing `key`. Small strata are included in full.

    The n-th row of each stratum gets a rank close to n. High ranks are filtered out to bound the input to the sort.
    """
    approx_rank = (F.xxhash64(key) / 2.0**64 + 0.5) * stratum_size
    return (
        df.filter(approx_rank <= 2 * limit + 100)
        .orderBy(approx_rank, *df.columns)
        .limit(limit)
    )

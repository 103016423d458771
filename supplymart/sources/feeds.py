"""Read a feed or the facility registry from a user-supplied path.

A path ending in `.parquet` is read as a Parquet table. Any other path is a CSV file or a directory of CSV files, each
decoded with the first of `charsets` that is valid for it. Data is never skipped or truncated: a file that cannot be
read in full fails the job with the reason.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.errors import JobError, MissingInput
from supplymart.functions.charsets import CHARSETS
from supplymart.operators.columns import conform_to_schema
from supplymart.schemas import (
    DATASET_LAYOUTS,
    FEED_POSITION,
    SOURCE_HEADERS,
    UNUSED_DISPATCH_FIELDS,
    TableSchema,
)
from supplymart.sources import filesystem
from supplymart.sources.landing import list_csv_input
from supplymart.sources.source_files import missing_columns_error, read_source_files

_HEADER_TO_COLUMN = {header.lower(): name for name, header in SOURCE_HEADERS.items()}
_PLACE = "_place_in_input"
_WRITTEN = "_day_written"


def read_feed(
    spark: SparkSession, path: str, charsets: Sequence[str] = CHARSETS
) -> DataFrame:
    """Read a feed with its source columns only. CSV columns are strings, with missing-value tokens converted to null."""
    return _read(spark, path, charsets).drop(_PLACE, _WRITTEN)


def read_in_order(
    spark: SparkSession, path: str, charsets: Sequence[str] = CHARSETS
) -> DataFrame:
    """Read a feed like `read_feed`, adding `src_seq` in file order if it is missing. Older CSV files come first."""
    return _with_src_seq(_read(spark, path, charsets)).drop(_WRITTEN)


def read_drop(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    charsets: Sequence[str] = CHARSETS,
    drop_date: date | None = None,
) -> DataFrame:
    """Read a feed and conform it to `schema` plus the position columns. Only the unused dispatch fields are optional.

    If the input has no drop_date column, it defaults to the `drop_date` argument, or else to the file's modification date.
    """
    df = _normalize_column_names(_with_src_seq(_read(spark, path, charsets)))
    if "drop_date" not in df.columns:
        df = df.withColumn(
            "drop_date", F.lit(drop_date) if drop_date else F.col(_WRITTEN)
        )
    return _conform_to_layout(
        df, path, FEED_POSITION | schema, optional=UNUSED_DISPATCH_FIELDS
    )


def read_registry(
    spark: SparkSession, path: str, charsets: Sequence[str] = CHARSETS
) -> DataFrame:
    """The facility registry, in which LATITUD and LONGITUD may stand for NORTE and ESTE.

    Only NOMBRE may be absent; such a registry matches by code alone.
    """
    filesystem.require_path(spark, path, "facility registry")
    df = _normalize_column_names(read_in_order(spark, path, charsets))
    if "norte" not in df.columns:
        df = df.withColumnsRenamed({"latitud": "norte", "longitud": "este"})
    return _conform_to_layout(
        df, path, DATASET_LAYOUTS["facility_registry"], optional=["nombre"]
    )


def _read(spark: SparkSession, path: str, charsets: Sequence[str]) -> DataFrame:
    filesystem.require_path(spark, path, "input")
    if not path.rstrip("/").endswith(".parquet"):
        return _read_csv(spark, path, charsets)
    df = spark.read.parquet(filesystem.literal(path))
    position_columns = (
        {_PLACE: F.col("_metadata.row_index") + 1} if len(df.inputFiles()) == 1 else {}
    )
    return df.withColumns(
        {**position_columns, _WRITTEN: F.to_date("_metadata.file_modification_time")}
    )


def _read_csv(spark: SparkSession, path: str, charsets: Sequence[str]) -> DataFrame:
    source = read_source_files(list_csv_input(spark, path), charsets)
    headers = source.headers()
    source = source.failing_with(missing_columns_error(headers))
    if failed_file := source.failures().first():
        raise JobError(f"{failed_file.file_name} {failed_file.failure}")
    if not headers:
        raise MissingInput(f"no CSV file found in {path}")
    source.require_well_formed()

    record_offset = F.sum("records").over(
        Window.orderBy("landed_at", "file_name")
    ) - F.col("records")
    columns = {f"cell{index}": header for index, header in enumerate(headers)}
    return source.cells(columns, earlier=record_offset).select(
        *(F.col(name).alias(header) for name, header in columns.items()),
        (F.col("earlier") + F.col("record_no")).alias(_PLACE),
        F.to_date("landed_at").alias(_WRITTEN),
    )


def _with_src_seq(df: DataFrame) -> DataFrame:
    if "src_seq" in map(str.lower, df.columns):
        return df.drop(_PLACE)
    if _PLACE not in df.columns:
        raise JobError(
            "a table of several files needs a column src_seq that gives the order of its rows"
        )
    return df.withColumnRenamed(_PLACE, "src_seq")


def _normalize_column_names(df: DataFrame) -> DataFrame:
    """Map source headers to schema column names, ignoring case."""
    return df.toDF(
        *(
            _HEADER_TO_COLUMN.get(header.lower(), header.lower())
            for header in df.columns
        )
    )


def _conform_to_layout(
    df: DataFrame, path: str, schema: TableSchema, optional: Collection[str]
) -> DataFrame:
    if missing_columns := [
        name for name in schema if name not in df.columns and name not in optional
    ]:
        raise JobError(
            f"{path} has another layout; it lacks the columns {', '.join(missing_columns)}"
        )
    return conform_to_schema(df, schema)

"""Files as rows: listing a landing folder, and fetching and storing files from inside tasks.

Spark's file sources pass over empty files and names that start with `_` or `.`, and its writers choose their own file
names. The cleaner has to report on every file and to name what it writes, so it uses Arrow's file systems. The task
functions are closures that need no installation of this package on the executors.
"""

import contextlib
import errno
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from supplymart.sources import filesystem
from supplymart.sources.dataset import UNLIMITED_FILE_AGE, MAX_MICRO_BATCH_BYTES

# Invalid file name errors are not retryable. Any other write error fails the task so that Spark retries it.
_BAD_NAME_ERRORS = (errno.ENAMETOOLONG, errno.EINVAL, errno.EILSEQ)
_ARROW_BATCH_BYTES = 32 * 2**20
_TASK_BYTES = 128 * 2**20


def _make_filesystem_resolver() -> Callable[[str], tuple[fs.FileSystem, str]]:
    """Return a function that resolves a qualified Hadoop path to an Arrow filesystem and a path within it."""

    def resolve(path: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        )

    return resolve


def _file_id() -> Column:
    """Build an ID that is stable while a file is unchanged and differs when the same file name is redelivered."""
    return F.shiftrightunsigned(
        F.xxhash64("file_name", "landed_at", "length"), 1
    ).alias("file_id")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List file_id, file_name, landed_at (UTC), length and path for the files in a folder, without opening them."""
    filesystem.require_path(spark, folder, "landing folder")
    folder = filesystem.qualify_path(spark, folder)
    arrow_fs, fs_path = _make_filesystem_resolver()(folder)
    return _build_listing(
        spark, folder, arrow_fs.get_file_info(fs.FileSelector(fs_path))
    )


def list_csv_input(spark: SparkSession, path: str) -> DataFrame:
    """List a single file, or the `*.csv` files in a folder, with the same columns as `list_folder`."""
    filesystem.require_path(spark, path, "input")
    path = filesystem.qualify_path(spark, path)
    arrow_fs, fs_path = _make_filesystem_resolver()(path)
    if (entry := arrow_fs.get_file_info(fs_path)).is_file:
        return _build_listing(spark, path.rpartition("/")[0], [entry])
    return filter_csv_files(list_folder(spark, path))


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Filter a listing to the `*.csv` files that the jobs ingest."""
    return files_df.filter(F.col("file_name").endswith(".csv"))


def stream_folder(
    spark: SparkSession, folder: str, batch_bytes: int = MAX_MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream a folder's listing regardless of file age. Files with a `stream_exclusion_reason` are omitted."""
    filesystem.require_path(spark, folder, "landing folder")
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE)
        .load(filesystem.literal(folder))
    )
    file_name = F.substring_index("path", "/", -1)
    landed_at = F.col("modificationTime").cast("timestamp_ntz")
    metadata_df = files_df.select(
        file_name.alias("file_name"), landed_at.alias("landed_at"), "length"
    )
    return _with_id_and_path(metadata_df, filesystem.qualify_path(spark, folder))


def stream_exclusion_reason() -> Column:
    """Return the reason Spark's file stream skips a listed file, or null if the file is not skipped."""
    has_reserved_name = F.col("file_name").rlike(r"\A[_.]")
    return F.when(F.col("length") == 0, "no header").when(
        has_reserved_name, "its name marks it as unfinished"
    )


def _build_listing(
    spark: SparkSession, folder: str, entries: list[fs.FileInfo]
) -> DataFrame:
    entries = [entry for entry in entries if entry.is_file]
    listing = pa.table(
        {
            "file_name": pa.array([entry.base_name for entry in entries], pa.string()),
            "landed_at": pa.array(
                [entry.mtime_ns // 1000 for entry in entries], pa.timestamp("us")
            ),
            "length": pa.array([entry.size for entry in entries], pa.int64()),
        }
    )
    files_df = spark.createDataFrame(
        listing, "file_name string, landed_at timestamp_ntz, length bigint"
    )
    return _with_id_and_path(files_df, folder)


def _with_id_and_path(files_df: DataFrame, folder: str) -> DataFrame:
    return files_df.select(
        _file_id(), "*", F.concat(F.lit(f"{folder}/"), "file_name").alias("path")
    )


def with_file_lengths(files_df: DataFrame) -> DataFrame:
    """Add the `length` of the file at each `path`; 0 if it cannot be opened."""
    sizes_df = _fetch_file_bytes(
        files_df, lambda source, _: str(source.size()).encode()
    )
    length = F.coalesce(F.col("file_bytes").cast("string").cast("bigint"), F.lit(0))
    return sizes_df.withColumn("length", length).drop("file_bytes")


def split_into_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each listed file into one row per `block_bytes`, with a zero-based `block` index."""
    last_block = F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / block_bytes)
    return files_df.withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))


def fetch_blocks(blocks_df: DataFrame, block_bytes: int) -> DataFrame:
    """Add `file_bytes` to rows from `split_into_blocks`, holding the complete lines that start within each block."""

    def find_line_start(source: pa.NativeFile, min_offset: int) -> int:
        position = min_offset - 1
        while 0 <= position < source.size():
            chunk = source.read_at(2**16, position)
            if line_end := re.search(rb"[\r\n]", chunk):
                return position + line_end.end()
            position += len(chunk)
        return source.size() if min_offset else 0

    def read_block(source: pa.NativeFile, row: dict) -> bytes:
        start, end = (
            find_line_start(source, block * block_bytes)
            for block in (row["block"], row["block"] + 1)
        )
        return source.read_at(end - start, start)

    return _fetch_file_bytes(
        _repartition_by_size(
            blocks_df, F.least("length", F.lit(block_bytes)), "path", "block"
        ),
        read_block,
    )


def _repartition_by_size(
    df: DataFrame, row_bytes: Column, *partition_columns: str
) -> DataFrame:
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
        ),
        *partition_columns,
    )


def _fetch_file_bytes(
    df: DataFrame, read_fn: Callable[[pa.NativeFile, dict], bytes | None]
) -> DataFrame:
    """Add `file_bytes` by calling `read_fn` on the file at each `path`; null if it is missing or access is denied."""
    resolve = _make_filesystem_resolver()
    batch_bytes = _ARROW_BATCH_BYTES

    def read_file(row: dict) -> bytes | None:
        arrow_fs, fs_path = resolve(row["path"])
        try:
            with arrow_fs.open_input_file(fs_path) as source:
                return read_fn(source, row)
        except (FileNotFoundError, PermissionError):
            return None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, row in enumerate(batch.to_pylist(), start=1):
                contents.append(read_file(row))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= batch_bytes or rows_read == len(batch):
                    batch_slice = batch.slice(rows_read - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return df.mapInArrow(
        read_files,
        StructType([*df.schema.toNullable(), StructField("file_bytes", BinaryType())]),
    )


def _make_atomic_writer() -> Callable[[str, Iterable[bytes | pa.Buffer]], str | None]:
    """Return a function that writes chunks to a temporary file and then renames it to the target path.

    The function returns an error message if the file name is invalid, or None on success.
    """
    resolve = _make_filesystem_resolver()
    bad_name_errors = _BAD_NAME_ERRORS

    def write_file(path: str, chunks: Iterable[bytes | pa.Buffer]) -> str | None:
        arrow_fs, fs_path = resolve(path)
        folder = fs_path.rpartition("/")[0]
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        arrow_fs.create_dir(folder)
        with arrow_fs.open_output_stream(temp_path, compression=None) as sink:
            for chunk in chunks:
                sink.write(chunk)
        try:
            arrow_fs.move(temp_path, fs_path)
        except OSError as error:
            if error.errno not in bad_name_errors:
                raise
            arrow_fs.delete_file(temp_path)
            return f"cannot be written: {os.strerror(error.errno).lower()}"
        return None

    return write_file


def store(df: DataFrame, content_columns: dict[str, str]) -> DataFrame:
    """Write files as a side effect of evaluating the returned DataFrame, which omits the content columns.

    `content_columns` maps each column of qualified paths to the binary column to write there. Null paths are skipped.
    A file gets its final name only when complete, so a failed or retried task leaves no partial output. If the
    filesystem rejects a name, the row's remaining files are skipped and `unwritten` holds the reason.
    """
    write_file = _make_atomic_writer()
    passthrough_schema = df.drop(*content_columns.values()).schema

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [None] * len(batch)
            for path_column, content_column in content_columns.items():
                for index, path in enumerate(batch[path_column].to_pylist()):
                    if path is not None and errors[index] is None:
                        errors[index] = write_file(
                            path, [batch[content_column][index].as_buffer()]
                        )
            yield batch.select(passthrough_schema.names).append_column(
                "unwritten", pa.array(errors, pa.string())
            )

    return df.mapInArrow(
        write_files,
        StructType([*passthrough_schema, StructField("unwritten", StringType())]),
    )


def write_file_parts(
    parts_df: DataFrame,
    copy_path_column: str,
    content_column: str,
    output_path_column: str,
) -> DataFrame:
    """Write files like `store`, from a listing with one row per `part`. Return only the first row of each file.

    The file at `path` is copied to the path in `copy_path_column`, and the parts in `content_column` are concatenated
    and written to the path in `output_path_column`. Both writes are streamed, so files can be of any size.
    """
    resolve = _make_filesystem_resolver()
    write_file = _make_atomic_writer()
    chunk_bytes = _ARROW_BATCH_BYTES
    passthrough_schema = parts_df.drop("path", "part", content_column).schema

    def write_copy_and_output(
        first_part: pa.RecordBatch, remaining_parts: Iterator[pa.RecordBatch]
    ) -> str | None:
        arrow_fs, fs_path = resolve(first_part["path"][0].as_py())
        try:
            source = arrow_fs.open_input_stream(fs_path, compression=None)
        except (FileNotFoundError, PermissionError):
            return "cannot be opened"
        with source:
            copy_error = write_file(
                first_part[copy_path_column][0].as_py(),
                iter(lambda: source.read(chunk_bytes), b""),
            )
        chunks = (
            row[content_column][0].as_buffer()
            for row in chain([first_part], remaining_parts)
        )
        return copy_error or write_file(
            first_part[output_path_column][0].as_py(), chunks
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        )
        for _, file_parts in groupby(rows, lambda row: row["path"][0].as_py()):
            first_part = next(file_parts)
            error = (
                write_copy_and_output(first_part, file_parts)
                if first_part[output_path_column][0].is_valid
                else None
            )
            yield first_part.select(passthrough_schema.names).append_column(
                "unwritten", pa.array([error], pa.string())
            )

    sorted_df = parts_df.repartition("path").sortWithinPartitions("path", "part")
    return sorted_df.mapInArrow(
        write_files, passthrough_schema.toNullable().add("unwritten", StringType())
    )


def remove_written_folder(folder: filesystem.RunFolder) -> None:
    """Delete a run folder written by `store`.

    Uses Arrow because the JVM cannot represent every file name without a UTF-8 locale.
    """
    arrow_fs, fs_path = _make_filesystem_resolver()(folder.path)
    with contextlib.suppress(FileNotFoundError):
        arrow_fs.delete_dir(fs_path)

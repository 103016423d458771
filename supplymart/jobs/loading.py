"""Idempotent write operations that jobs use to load rows into tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.errors import RejectedRows
from supplymart.operators.merge import (
    Dimension,
    cluster_by_key,
    find_new_members,
    semi_join,
    filter_to_key_range,
    anti_join,
)
from supplymart.operators.repeats import find_new_rows
from supplymart.operators.validation import REASON_COLUMN, accepted, get_rejected_rows
from supplymart.session import overridden
from supplymart.sources import filesystem
from supplymart.sources.scratch import working_folder, write_and_reload
from supplymart.sources.table import Transform, CommitMetadata, Table, scan


@dataclass(frozen=True)
class ValidationSplit:
    """The accepted and rejected rows written by `split_validated_rows`."""

    accepted: DataFrame
    accepted_paths: list[str]
    rejected: DataFrame


def split_validated_rows(validated: DataFrame, folder: str) -> ValidationSplit:
    """Write the result of `validate_rows` to a new folder in one pass, partitioned into accepted and rejected rows."""
    spark = validated.sparkSession
    # Allow more than the two writers each task needs; otherwise it first sorts all its rows by the partition column.
    with overridden(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        validated.withColumn(
            "rejected", F.col(REASON_COLUMN).isNotNull()
        ).write.partitionBy("rejected").parquet(folder)
    partition_paths = f"{folder}/rejected=false", f"{folder}/rejected=true"
    accepted_paths, rejected_paths = (
        [path] if filesystem.exists(spark, path) else [] for path in partition_paths
    )
    rejected = get_rejected_rows(scan(spark, validated.schema, rejected_paths))
    return ValidationSplit(
        scan(spark, accepted(validated).schema, accepted_paths),
        accepted_paths,
        rejected,
    )


def quarantine(table: Table, rejected: DataFrame, strict: bool = False) -> None:
    """Quarantine rows from `get_rejected_rows` for repair. In strict mode, raise afterwards if there are any."""
    append_new_rows(table, rejected)
    if strict and (example := rejected.first()):
        raise RejectedRows(
            f"rows were refused, one because {example[REASON_COLUMN]}; all are listed in {table.path}"
        )


def load_validated_rows(
    validated: DataFrame, target: Table, quarantine_table: Table, strict: bool = False
) -> None:
    """Quarantine the rows rejected by `validate_rows`, then overwrite the target with the accepted rows."""
    split = split_validated_rows(validated, target.new_folder().path)
    quarantine(quarantine_table, split.rejected, strict)
    target.adopt(split.accepted_paths, split.accepted.schema)


def append_new_rows(table: Table, df: DataFrame) -> None:
    """Append the distinct rows that are not already in the table, adding any new columns to its schema."""
    if table.exists():
        table.add_columns(df.schema)
        df = df.to(table.version().schema)
    folder = table.new_folder()
    try:
        incoming = write_and_reload(df, folder.path)
        table.append(
            find_new_rows(
                incoming, scan(table.spark, incoming.schema, table.version().paths)
            )
        )
    finally:
        folder.discard()


def insert_new_members(
    table: Table,
    dimension: Dimension,
    feed: DataFrame,
    order_by: Sequence[str],
    facts: DataFrame | None = None,
) -> None:
    """Insert the feed's new dimension members. Existing members are not rewritten, so their ids are stable."""
    table.append(
        find_new_members(
            dimension, table.create(dimension.layout).read(), feed, order_by, facts
        )
    )


def upsert_into(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    notes: CommitMetadata | None = None,
) -> None:
    """Upsert a batch with one row per key in a single commit.

    Files are clustered by key range, and only those with an updated row are rewritten. Voucher and order numbers
    increase over time, so a batch of recent corrections does not rewrite historical files.
    """
    if not table.has_files():
        table.append(cluster_by_key(batch, keys), notes)
        return
    schema = table.version().schema
    new_paths = table.write_files(cluster_by_key(batch.to(schema), keys))
    delete_keys(
        table, scan(table.spark, schema, new_paths), keys, adding=new_paths, notes=notes
    )


def delete_keys(
    table: Table,
    to_delete: DataFrame,
    keys: Sequence[str],
    adding: Sequence[str] = (),
    notes: CommitMetadata | None = None,
) -> None:
    """Delete the rows whose unique key is in `to_delete`, and add paths from `write_files` in the same commit."""

    def drop_matching_rows(existing: DataFrame) -> DataFrame:
        return cluster_by_key(anti_join(existing, to_delete, keys, hot_keys=()), keys)

    table.rewrite(
        _find_files_with_keys(table, to_delete, keys), drop_matching_rows, adding, notes
    )


def merge_into(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    reduce: Transform,
    notes: CommitMetadata | None = None,
) -> None:
    """Like `upsert_into`, but `reduce` combines the existing and incoming rows into one row per key."""
    if not table.has_files():
        table.append(cluster_by_key(batch, keys), notes)
        return

    def merge_batch(existing: DataFrame) -> DataFrame:
        merged = reduce(
            semi_join(existing, incoming, keys, hot_keys=()).unionByName(incoming)
        )
        return cluster_by_key(
            anti_join(existing, incoming, keys, hot_keys=()).unionByName(merged), keys
        )

    with working_folder(table.spark, "batch") as folder:
        incoming = write_and_reload(batch, folder)
        if files := _find_files_with_keys(table, incoming, keys):
            table.rewrite(files, merge_batch, notes=notes)
        else:
            table.append(cluster_by_key(incoming, keys), notes)


def rewrite_files_with_flags(
    table: Table, files: Sequence[str], transform: Transform
) -> DataFrame:
    """Rewrite `files`, which may be an empty list, by applying `transform`, and return all rows of the table.

    Columns added by `transform` are not added to the table schema. They are returned, null for rows in other files, so
    that a job can identify its changes without joining the table to its previous version.
    """
    current = table.version()
    transformed = transform(scan(table.spark, current.schema, files))
    new_paths = table.write_files(transformed)
    unchanged = scan(table.spark, current.schema, table.swap(current, files, new_paths))
    return scan(table.spark, transformed.schema, new_paths).unionByName(
        unchanged, allowMissingColumns=True
    )


def _find_files_with_keys(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> list[str]:
    return table.files_of(
        semi_join(
            filter_to_key_range(table.locate(*keys), df, keys[0]), df, keys, hot_keys=()
        )
    )

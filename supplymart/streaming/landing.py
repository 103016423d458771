"""Streaming ingestion of dispatch files from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.jobs.loading import append_new_rows
from supplymart.operators.columns import conform_to_schema
from supplymart.operators.versions import latest_per_key
from supplymart.plans.dispatches import LINE_KEY, extract_from_files
from supplymart.plans.landing import (
    DEFAULT_RULES,
    CleaningRules,
    outcome_columns,
    parse_files,
)
from supplymart.schemas import FILE_IDENTITY, FILE_ORDER, FILE_OUTCOME, FILE_POSITION
from supplymart.sources.landing import (
    filter_csv_files,
    stream_exclusion_reason,
    list_folder,
    stream_folder,
)
from supplymart.sources.scratch import scratch_scope, write_and_reload
from supplymart.streaming.batches import MicroBatch, StreamingJob, StreamStore
from supplymart.streaming.dispatches import stage_lines

_CONTENT_COLUMNS = ("part", "header", "kept", "kept_before")


def ingest_dispatch_files(
    files_df: DataFrame, store: StreamStore, rules: CleaningRules = DEFAULT_RULES
) -> StreamingJob:
    """Upsert each line's latest record and occurrence count into `lines`, and record each file's status in `outcomes`.

    A failed file is only recorded in `outcomes` and does not stop the stream.
    """
    return StreamingJob(
        [store.start(files_df, lambda batch: _ingest_batch(batch, store, rules))],
        store.table("lines"),
    )


def ingest_landing_folder(
    folder: str, store: StreamStore, rules: CleaningRules = DEFAULT_RULES
) -> StreamingJob:
    """Ingest a folder's dispatch files. Files the stream skips are recorded as failed at startup and on each batch."""
    spark = store.warehouse.spark

    def record_excluded_files() -> None:
        listing_df = filter_csv_files(list_folder(spark, folder)).withColumn(
            "failure", stream_exclusion_reason()
        )
        excluded_df = listing_df.filter(F.col("failure").isNotNull()).withColumn(
            "status", F.lit("failed")
        )
        if not excluded_df.isEmpty():
            append_new_rows(
                store.table("outcomes"), conform_to_schema(excluded_df, FILE_OUTCOME)
            )

    def process_batch(batch: MicroBatch) -> None:
        _ingest_batch(batch, store, rules)
        record_excluded_files()

    record_excluded_files()
    return StreamingJob(
        [store.start(stream_folder(spark, folder), process_batch)], store.table("lines")
    )


def _ingest_batch(batch: MicroBatch, store: StreamStore, rules: CleaningRules) -> None:
    with scratch_scope():
        files_df = parse_files(batch.rows, rules)
        parsed_df = write_and_reload(
            files_df.select(*FILE_IDENTITY, *outcome_columns(), *_CONTENT_COLUMNS),
            f"{batch.folder}/parsed",
        )
    batch.append_to(
        store.table("outcomes"),
        parsed_df.filter(F.col("part") == 0).drop(*_CONTENT_COLUMNS),
    )

    columns = [*LINE_KEY, *FILE_POSITION, "cantidades", "total", "anulados"]
    staged_df = stage_lines(extract_from_files(parsed_df), columns, batch, store)
    batch.merge_into(
        store.table("lines"),
        staged_df.withColumn("times_seen", F.lit(1)),
        LINE_KEY,
        _deduplicate_with_count,
    )


def _deduplicate_with_count(records: DataFrame) -> DataFrame:
    return latest_per_key(records, LINE_KEY, FILE_ORDER, times_seen=F.sum("times_seen"))

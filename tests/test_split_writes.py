"""Tests that validated rows are written incrementally, so task memory is independent of row count."""

import pyarrow as pa
from pyspark.sql import functions as F

from supplymart.jobs.loading import load_validated_rows, split_validated_rows
from supplymart.operators.validation import validate_rows

NUM_ROWS = 300_000


def make_rows_with_open_file_count(spark, output_dir, reject_condition):
    """Build one partition of validated rows, each tagged with the number of files open under `output_dir` when produced."""

    def add_open_file_count(batches):
        for batch in batches:
            open_file_count = len(
                set(output_dir.glob("**/_temporary/**/rejected=*/*.parquet"))
            )
            yield batch.append_column(
                "files_begun", pa.array([open_file_count] * len(batch), pa.int32())
            )

    df = spark.range(NUM_ROWS, numPartitions=1).withColumn("padding", F.lit("x" * 200))
    instrumented_df = df.mapInArrow(
        add_open_file_count, "id bigint, padding string, files_begun int"
    )
    return validate_rows(instrumented_df, rules={"unwanted": F.expr(reject_condition)})


def test_accepted_and_rejected_rows_are_written_incrementally(spark, tmp_path):
    split = split_validated_rows(
        make_rows_with_open_file_count(spark, tmp_path, "id % 1000 = 0"),
        str(tmp_path / "split"),
    )
    assert tuple(split.accepted.agg(F.count("*"), F.max("files_begun")).first()) == (
        NUM_ROWS - 300,
        2,
    )
    assert split.rejected.count() == 300


def test_mostly_invalid_load_quarantines_all_rejected_rows_without_buffering(
    spark, tmp_path, warehouse
):
    staging_table = warehouse.staging("lines")
    quarantine_table = warehouse.quarantine("lines")
    load_validated_rows(
        make_rows_with_open_file_count(spark, tmp_path, "id % 3 > 0"),
        staging_table,
        quarantine_table,
    )
    assert tuple(
        staging_table.read().agg(F.count("*"), F.max("files_begun")).first()
    ) == (NUM_ROWS // 3, 2)
    assert (
        quarantine_table.read().filter("reason = 'unwanted'").count()
        == NUM_ROWS - NUM_ROWS // 3
    )

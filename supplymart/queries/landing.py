"""Queries for cleaning and inspecting landing zone files."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs.landing import clean_landed_files, quarantine_overlong_records
from supplymart.operators.sizing import spread
from supplymart.plans.landing import (
    WINDOWS_RULES,
    extract_cleaned_records,
    detect_encodings,
    parse_files,
    find_duplicate_files,
)
from supplymart.queries.inputs import create_empty_warehouse, read


def clean_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and archive every landing CSV file, and return each file's status and row counts."""
    results = clean_landed_files(
        create_empty_warehouse(spark),
        read(spark, data_dir, "landing_files"),
        WINDOWS_RULES,
    )
    return results.select(
        "file_id",
        "file_name",
        "encoding",
        "status",
        "rows_bad",
        "rows_dropped",
        "rows_written",
    )


def clean_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records as arrays of field values, regardless of each file's schema."""
    return extract_cleaned_records(
        parse_files(read(spark, data_dir, "landing_files"), WINDOWS_RULES)
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that have more fields than their header so that they can be repaired."""
    files = read(spark, data_dir, "landing_files")
    return quarantine_overlong_records(
        create_empty_warehouse(spark), files, WINDOWS_RULES
    ).read()


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each landing file's encoding, and whether trying cp1252 and latin1 first would decode it incorrectly."""
    return detect_encodings(spread(read(spark, data_dir, "landing_files"), "file_id"))


DUPLICATE_FILES_SQL = """
SELECT file_id, file_name, first(file_id) OVER same AS original_id, first(file_name) OVER same AS original_name
FROM landing_files WHERE octet_length(file_bytes) > 0
WINDOW same AS (PARTITION BY file_bytes ORDER BY landed_at, file_id) QUALIFY file_id <> original_id
"""


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with duplicate content, usually resent under a new name, and the original of each."""
    return find_duplicate_files(read(spark, data_dir, "landing_files"))

"""Cleaning a landing folder.

The job only reads the landing folder. A cleaned file's original is copied to the archive and entered in the table
of outcomes, and that entry is what keeps it from being taken again; a failed file stays pending. Under the
warehouse's root, with a folder per file so that namesakes cannot overwrite each other:

    files/cleaned/<file_id>/CLEAN_<name>
    files/archive/<file_id>/<yyyyMMdd>_<name>
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.jobs.loading import append_new_rows, upsert_into
from supplymart.plans import landing
from supplymart.plans.landing import DEFAULT_RULES, CleaningRules
from supplymart.schemas import FILE_IDENTITY
from supplymart.sources import filesystem
from supplymart.sources.landing import (
    filter_csv_files,
    list_folder,
    store,
    write_file_parts,
    with_file_lengths,
)
from supplymart.sources.scratch import materialize
from supplymart.sources.table import Table
from supplymart.sources.warehouse import Warehouse

_CLEANED_ONLY_COLUMNS = (
    "rows_bad",
    "rows_dropped",
    "rows_written",
    "cleaned_path",
    "archive_path",
)


def get_outcome_table(warehouse: Warehouse, job: str = "clean") -> Table:
    """Return the table of each file's latest outcome. Each job has its own, so jobs track files independently."""
    return warehouse.table("files", f"{job}_outcomes")


def clean_landing_folder(
    warehouse: Warehouse, folder: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean and archive the folder's pending CSV files, and return the outcome of each."""
    return clean_landed_files(warehouse, list_folder(warehouse.spark, folder), rules)


def clean_landed_files(
    warehouse: Warehouse, files: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean and archive pending CSV files from a listing or a table of file contents, and return their outcomes."""
    table = get_outcome_table(warehouse)
    outcomes = write_cleaned_files(
        warehouse,
        find_pending_files(table, files),
        rules,
        f"{warehouse.root}/files/cleaned",
    )
    record_outcomes(table, outcomes)
    return outcomes


def find_pending_files(outcome_table: Table, files: DataFrame) -> DataFrame:
    """Return the CSV files that are not yet recorded as cleaned."""
    candidates = filter_csv_files(files)
    if not outcome_table.exists():
        return candidates
    return candidates.join(
        outcome_table.read().filter(F.col("status") == "cleaned"),
        list(FILE_IDENTITY),
        "left_anti",
    )


def write_cleaned_files(
    warehouse: Warehouse, files: DataFrame, rules: CleaningRules, folder: str
) -> DataFrame:
    """Write each file's cleaned copy under `folder` and archive the original.

    The returned outcomes are not yet recorded, so the files stay pending until `record_outcomes` is called.
    """

    def build_output_path(parent: str, prefix: str) -> Column:
        parent = filesystem.qualify_path(warehouse.spark, parent)
        name = F.regexp_replace("file_name", r"[/\x00]", "_")
        return F.when(
            F.col("failure").isNull(),
            F.concat(F.lit(f"{parent}/"), "file_id", F.lit(f"/{prefix}"), name),
        )

    is_listing = "file_bytes" not in files.columns
    outputs = landing.parse_files(files, rules).select(
        *FILE_IDENTITY,
        *landing.outcome_columns(),
        (
            "length"
            if is_listing
            else F.length("file_bytes").cast("bigint").alias("length")
        ),
        build_output_path(folder, "CLEAN_").alias("cleaned_path"),
        build_output_path(
            f"{warehouse.root}/files/archive", f"{date.today():%Y%m%d}_"
        ).alias("archive_path"),
        landing.cleaned_text().cast("binary").alias("cleaned_bytes"),
        *(["path", "part"] if is_listing else ["file_bytes"]),
    )
    # The archive copy has the longer name, so a name that is too long fails before anything is written.
    if is_listing:
        write_results = write_file_parts(
            outputs, "archive_path", "cleaned_bytes", "cleaned_path"
        )
    else:
        write_results = store(
            outputs, {"archive_path": "file_bytes", "cleaned_path": "cleaned_bytes"}
        )
    is_written = F.col("unwritten").isNull()
    outcomes = write_results.withColumns(
        {
            **{name: F.when(is_written, F.col(name)) for name in _CLEANED_ONLY_COLUMNS},
            "status": F.when(is_written, F.col("status")).otherwise("failed"),
            "failure": F.coalesce("failure", "unwritten"),
        }
    )
    return materialize(outcomes.drop("unwritten"), "outcomes")


def read_cleaned_files(outcomes: DataFrame) -> DataFrame:
    """Read and parse the cleaned files referenced by `outcomes`."""
    written = outcomes.filter(F.col("cleaned_path").isNotNull())
    listing = with_file_lengths(
        written.select(*FILE_IDENTITY, F.col("cleaned_path").alias("path"))
    )
    return landing.parse_cleaned_files(materialize(listing, "files"))


def record_outcomes(table: Table, outcomes: DataFrame) -> None:
    """Upsert new or changed outcomes, which marks the cleaned files as archived."""
    upsert_into(
        table,
        outcomes.subtract(table.read()) if table.exists() else outcomes,
        list(FILE_IDENTITY),
    )


def quarantine_overlong_records(
    warehouse: Warehouse, files: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Table:
    """Quarantine the records that the cleaner skips or fails on, so that they can be repaired and resubmitted."""
    table = warehouse.quarantine("landed_records")
    append_new_rows(table, landing.overlong_records(landing.parse_files(files, rules)))
    return table

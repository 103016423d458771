"""Jobs that process raw source CSV files without cleaning them first, and account for every file and record.

`files` is a listing from `list_csv_input`, or a table of file contents.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.charsets import CHARSETS
from supplymart.jobs import enrichment, staging
from supplymart.jobs.loading import load_validated_rows, quarantine
from supplymart.operators.validation import REASON_COLUMN
from supplymart.plans import audit, dispatches, geography
from supplymart.schemas import FILE_ORDER, FILE_POSITION, RAW_REGISTRY, SOURCE_HEADERS
from supplymart.sources.csv_files import write_csv
from supplymart.sources.scratch import materialize
from supplymart.sources.source_files import (
    SourceFiles,
    missing_columns_error,
    read_source_files,
)
from supplymart.sources.table import Table
from supplymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNLOADED_DISPATCH_FILES = "unloaded_dispatch_files"
UNREAD_REGISTRY_FILES = "unread_registry_files"
REGISTRY_RECORDS = "registry_records"

_AUDIT_SOURCE_COLUMNS = (
    "n_pecosa",
    "fec_emision_pecosa",
    "punto_destino",
    "referencia_siga",
    *audit.AUDITED_FIELDS,
)
_AUDIT_COMPUTED_COLUMNS = ("total_calculado", "diferencia")


def stage_source_files(
    warehouse: Warehouse,
    files: DataFrame,
    charsets: Sequence[str] = ("utf-8",),
    strict: bool = False,
) -> Table:
    """Overwrite dispatch staging with the records of the files that have exactly the source system's 30 fields.

    Text is loaded unchanged. Rejected records are quarantined, and in strict mode any rejection fails the load.
    The UNLOADED_DISPATCH_FILES report gives the reason for each skipped file.
    """
    expected_header = F.lit([header.lower() for header in SOURCE_HEADERS.values()])
    has_header_mismatch = (
        F.transform("header", lambda name: F.lower(name)) != expected_header
    )
    source = read_source_files(files, charsets).failing_with(
        F.when(has_header_mismatch, "has another header")
    )
    warehouse.report(UNLOADED_DISPATCH_FILES).replace(source.failures())

    table = warehouse.staging(staging.DISPATCHES)
    validated = dispatches.validate_source_records(
        source.cells(SOURCE_HEADERS, missing_tokens=[""])
    )
    load_validated_rows(
        validated, table, warehouse.quarantine(staging.DISPATCHES), strict
    )
    return table


def audit_source_files(
    files: DataFrame,
    reports_dir: str,
    charsets: Sequence[str] = CHARSETS,
    threshold: float = audit.TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Audit line totals, and return every record with its `finding`: ok, discrepancy or too_long.

    The discrepancies, with all their fields, and the files that could not be audited are each written as a report
    under `reports_dir`, if there are any. In strict mode an overlong record or an unclosed quote fails the audit.
    """
    source = read_source_files(files, charsets).failing_with(
        missing_columns_error(audit.AUDITED_FIELDS)
    )
    if not source.failures().isEmpty():
        log.warning(
            "some files were not audited; see %s",
            write_csv(source.failures(), reports_dir, "unaudited_files"),
        )
    if strict:
        source.require_well_formed()

    # The fields of an overlong record are misaligned, so they are all set to null.
    is_aligned = ~F.col("too_long")
    finding = (
        F.when(~is_aligned, "too_long")
        .when(audit.is_flagged(threshold), "discrepancy")
        .otherwise("ok")
    )
    compared = audit.with_differences(
        source.cells({name: SOURCE_HEADERS[name] for name in _AUDIT_SOURCE_COLUMNS})
    )
    output_columns = [
        F.when(is_aligned, F.col(name)).alias(name)
        for name in (*_AUDIT_SOURCE_COLUMNS, *_AUDIT_COMPUTED_COLUMNS)
    ]
    findings = materialize(
        compared.select(*FILE_POSITION, finding.alias("finding"), *output_columns),
        "findings",
    )

    discrepancies = findings.filter(F.col("finding") == "discrepancy").select(
        "file_id", "record_no", *_AUDIT_COMPUTED_COLUMNS
    )
    if not discrepancies.isEmpty():
        write_csv(_with_all_fields(discrepancies, source), reports_dir, "discrepancies")
    return findings


def enrich_from_registry_files(
    warehouse: Warehouse,
    files: DataFrame,
    charsets: Sequence[str] = CHARSETS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the destinations' geography from the registry files. Files that landed earlier take precedence.

    Returns all destinations with `tipo_match` and the `file_id` and `record_no` of the matching registry record.
    Overlong records are quarantined in REGISTRY_RECORDS, and unusable files are reported in UNREAD_REGISTRY_FILES. In
    strict mode an overlong record or an unclosed quote fails the job before it modifies the mart. An empty registry
    also leaves the mart unchanged, but does not raise.
    """
    source = read_source_files(files, charsets).failing_with(
        missing_columns_error(["cod_ue"])
    )
    warehouse.report(UNREAD_REGISTRY_FILES).replace(source.failures())
    overlong = source.overlong_records().withColumn(
        REASON_COLUMN, F.lit("too many fields")
    )
    quarantine(warehouse.quarantine(REGISTRY_RECORDS), overlong)
    if strict:
        source.require_well_formed()

    records = source.cells({name: name for name in RAW_REGISTRY}).filter(
        ~F.col("too_long")
    )
    registry = materialize(
        records.select(F.struct(*FILE_ORDER).alias("src_seq"), *RAW_REGISTRY),
        "registry",
    )
    if registry.isEmpty():
        log.warning("the registry has no records, so the destinations stay as they are")
        match_schema = {
            "tipo_match": "string",
            "file_id": "bigint",
            "record_no": "bigint",
        }
        return warehouse.star().locations.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in match_schema.items()}
        )

    enriched = enrichment.update_geography(warehouse, registry)
    log.info("destinations placed: %s", geography.count_matches(enriched))
    lineage = enriched.select(
        "id_ubicacion", "tipo_match", "registry_seq.file_id", "registry_seq.record_no"
    )
    return warehouse.star().locations.join(lineage, "id_ubicacion", "left")


def _with_all_fields(discrepancies: DataFrame, source: SourceFiles) -> DataFrame:
    join_keys = ["file_id", "record_no"]
    filtered_source = SourceFiles(
        source.files, source.records.join(discrepancies, join_keys, "left_semi")
    )
    columns = {f"cell{index}": header for index, header in enumerate(source.headers())}
    fields = [
        F.col(name).alias(header)
        for name, header in columns.items()
        if header.lower() not in _AUDIT_COMPUTED_COLUMNS
    ]
    return (
        filtered_source.cells(columns)
        .join(discrepancies, join_keys)
        .select(*fields, *_AUDIT_COMPUTED_COLUMNS)
    )

"""Truncate and load the staging tables.

Each load overwrites its table atomically. Invalid rows go to the quarantine table of the same name; in strict
mode any invalid row also fails the load, leaving the staging table unchanged.
"""

from pyspark.sql import DataFrame

from supplymart import schemas
from supplymart.jobs.loading import load_validated_rows
from supplymart.operators.sizing import spread
from supplymart.plans import dispatches, registry, requests
from supplymart.plans.landing import DEFAULT_RULES, CleaningRules, parse_files
from supplymart.sources.csv_files import read_typed_csv, write_csv
from supplymart.sources.table import Table
from supplymart.sources.warehouse import Warehouse

DISPATCHES = "stg_despachos"
REGISTRY = "stg_registro"
REQUESTS = "stg_solicitudes"

STANDARD_CSV_SCHEMA = schemas.FEED_POSITION | schemas.STANDARD_DISPATCH
REGISTRY_CSV_SCHEMA = schemas.REGISTRY_POSITION | schemas.STAGED_REGISTRY


def export_standard_dispatches(raw: DataFrame, parent_dir: str) -> str:
    """Standardize the raw feed, write it with STANDARD_CSV_SCHEMA, and return the output folder."""
    return write_csv(
        dispatches.standardize(spread(raw, "src_seq")), parent_dir, "dispatches"
    )


def stage_standard_csv(warehouse: Warehouse, path: str, strict: bool = False) -> Table:
    """Stage a CSV export of standardized dispatch lines."""
    return stage_dispatches(
        warehouse, read_typed_csv(warehouse.spark, path, STANDARD_CSV_SCHEMA), strict
    )


def stage_dispatch_files(
    warehouse: Warehouse,
    files: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> Table:
    """Stage the dispatch files found in a landing folder listing or a table of file contents."""
    return stage_dispatches(
        warehouse,
        dispatches.standardize(
            dispatches.extract_from_files(parse_files(files, rules))
        ),
        strict,
    )


def stage_dispatches(
    warehouse: Warehouse, standardized: DataFrame, strict: bool = False
) -> Table:
    """Stage standardized dispatch lines, together with their position columns."""
    return _load_staging_table(
        warehouse, DISPATCHES, dispatches.validate_for_staging(standardized), strict
    )


def export_clean_registry(raw: DataFrame, parent_dir: str) -> str:
    """Clean the registry, write it with REGISTRY_CSV_SCHEMA, and return the output folder."""
    return write_csv(registry.clean_registry(raw), parent_dir, "registry")


def stage_registry_csv(warehouse: Warehouse, path: str, strict: bool = False) -> Table:
    """Stage a CSV export of the registry."""
    return stage_registry(
        warehouse, read_typed_csv(warehouse.spark, path, REGISTRY_CSV_SCHEMA), strict
    )


def stage_registry(warehouse: Warehouse, df: DataFrame, strict: bool = False) -> Table:
    """Stage a raw or cleaned registry. Position columns are kept because file order breaks ties between matches."""
    return _load_staging_table(
        warehouse,
        REGISTRY,
        registry.check_for_staging(registry.clean_registry(df)),
        strict,
    )


def stage_registry_files(
    warehouse: Warehouse,
    files: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> Table:
    """Stage the landed registry files."""
    return stage_registry(
        warehouse, registry.from_files(parse_files(files, rules)), strict
    )


def stage_request_files(
    warehouse: Warehouse, files: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Table:
    """Stage the landed order files. Fields are kept as strings with no length limit, so no row is rejected."""
    table = warehouse.staging(REQUESTS)
    table.replace(requests.from_files(parse_files(files, rules)))
    return table


def _load_staging_table(
    warehouse: Warehouse, table_name: str, validated: DataFrame, strict: bool
) -> Table:
    table = warehouse.staging(table_name)
    load_validated_rows(validated, table, warehouse.quarantine(table_name), strict)
    return table

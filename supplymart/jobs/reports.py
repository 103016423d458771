"""Write the audit, data quality and dashboard outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.errors import ConstraintViolation
from supplymart.operators.profile import profile_columns
from supplymart.operators.sizing import spread
from supplymart.plans import audit, kpis, mart_quality, requests
from supplymart.schemas import FEED_POSITION
from supplymart.sources.csv_files import write_csv
from supplymart.sources.scratch import materialize
from supplymart.sources.star import StarSchema
from supplymart.sources.table import Table, scan
from supplymart.sources.warehouse import Warehouse


def audit_totals(
    lines: DataFrame, reports_dir: str, threshold: float = audit.TOLERANCE
) -> DataFrame:
    """Audit raw dispatch lines and return the discrepancies. A report is written only if there are any."""
    discrepancies = materialize(
        audit.find_discrepancies(lines, threshold), "discrepancies"
    )
    if not discrepancies.isEmpty():
        write_csv(discrepancies, reports_dir, "discrepancies")
    return discrepancies


def profile_feed(feed: DataFrame, reports_dir: str) -> DataFrame:
    """Write and return the profile of all fields of a raw feed."""
    fields = [name for name in feed.columns if name not in FEED_POSITION]
    profile = materialize(
        profile_columns(spread(feed, "src_seq"), fields, "src_seq"), "profile"
    )
    write_csv(profile, reports_dir, "profile")
    return profile


def reconcile_feeds(
    warehouse: Warehouse, request_lines: DataFrame, voucher_lines: DataFrame
) -> DataFrame:
    """Return the reconciliation of the two feeds, and write a report of the keys that an inner join would drop."""
    reconciled = materialize(
        requests.reconcile(request_lines, voucher_lines), "reconciliation"
    )
    warehouse.report("unmatched_keys").replace(
        reconciled.filter(F.col("status") != "both")
    )
    return reconciled


def export_dashboard(warehouse: Warehouse) -> Table:
    """Overwrite the denormalized table that the dashboard reads."""
    table = warehouse.report("dashboard_extract")
    table.replace(kpis.build_dashboard_extract(warehouse.star()))
    return table


def check_mart(
    warehouse: Warehouse, star: StarSchema | None = None, strict: bool = False
) -> DataFrame:
    """Validate a star schema (default: the warehouse's), store violating row ids, and return a count per constraint.

    In strict mode any violation raises, which blocks the subsequent write or publication.
    """
    table = warehouse.report("constraint_violations")
    table.replace(mart_quality.find_constraint_violations(star or warehouse.star()))
    if strict and (violation := table.read().first()):
        raise ConstraintViolation(
            f"row {violation.row_id} of {violation.table_name} breaks the {violation.rule} rule of {violation.column_name}; "
            f"all violations are listed in {table.path}"
        )
    return mart_quality.summarize_violations(table.read())


def replace_if_valid(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    """Overwrite one mart table unless doing so would violate a constraint. `df` is computed only once."""
    table = warehouse.mart(table_name)
    current_star = warehouse.star()
    new_paths = table.write_files(df)
    candidate = scan(warehouse.spark, df.schema, new_paths)
    check_mart(
        warehouse,
        StarSchema(
            lambda name: candidate if name == table_name else current_star.read(name)
        ),
        strict=True,
    )
    table.adopt(new_paths, df.schema)

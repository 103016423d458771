"""Load the order feed into the request fact table, which shares the dispatch mart's dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplymart.jobs.loading import quarantine, upsert_into
from supplymart.jobs.staging import stage_request_files
from supplymart.operators.merge import cluster_by_key
from supplymart.operators.validation import accepted, get_rejected_rows
from supplymart.plans import requests
from supplymart.schemas import FEED_ORDER, FILE_ORDER, REQUEST_FACT
from supplymart.sources.table import Table
from supplymart.sources.warehouse import Warehouse

FACTS = "fact_solicitudes"
FACT_KEY = ("nro_solicitud",)


def load_requests(
    warehouse: Warehouse,
    staged: DataFrame,
    strict: bool = False,
    order_by: Sequence[str] = FEED_ORDER,
) -> Table:
    """Upsert staged order lines on nro_solicitud. Invalid lines are quarantined and, if `strict`, fail the load."""
    table = warehouse.mart(FACTS).create(REQUEST_FACT)
    validated = requests.validate_requests(staged)
    quarantine(warehouse.quarantine(FACTS), get_rejected_rows(validated), strict)
    upsert_into(
        table,
        requests.build_request_facts(accepted(validated), warehouse.star(), order_by),
        FACT_KEY,
    )
    return table


def load_request_files(
    warehouse: Warehouse, files: DataFrame, strict: bool = False
) -> Table:
    """Stage the landed order files, load their lines in arrival order, and truncate the staging table."""
    staging_table = stage_request_files(warehouse, files)
    table = load_requests(warehouse, staging_table.read(), strict, FILE_ORDER)
    staging_table.truncate()
    return table


def repair_default_products(warehouse: Warehouse) -> DataFrame:
    """Remap unknown-product facts whose code is now in the dimension, and report on all unknown-product facts."""
    table = warehouse.mart(FACTS)
    products = warehouse.star().products
    report = requests.build_repair_report(table.read(), products)

    def repair_products(facts: DataFrame) -> DataFrame:
        return requests.with_repaired_products(facts, products)

    files = table.files_of(
        repair_products(table.locate("id_producto", "codigo_siga").distinct()).filter(
            "repaired"
        )
    )
    table.rewrite(files, lambda facts: cluster_by_key(repair_products(facts), FACT_KEY))
    return report

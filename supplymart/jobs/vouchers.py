"""Incrementally load batches of the voucher feed into its star schema.

Staging may hold several batches, for example during a catch-up load. They are applied together, with the same result
as applying them sequentially in date order, so the fact table is rewritten once rather than once per batch.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.errors import JobError
from supplymart.jobs.loading import insert_new_members, merge_into, upsert_into
from supplymart.plans import vouchers
from supplymart.plans.dispatch_mart import with_fact_key
from supplymart.schemas import FEED_ORDER, FEED_POSITION, VOUCHER, VOUCHER_FACT
from supplymart.session import run_concurrently
from supplymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED = "stg_pecosas"
FACTS = "fact_logistica"
LEDGER = "ledger"

_COMPLETED_BATCHES_KEY = "finished_drops"
_BATCH_CHECKSUMS_KEY = "drop_digests"


def load_pending_batches(warehouse: Warehouse, feed: DataFrame) -> None:
    """Stage and load the batches that no previous run completed. This also resumes an interrupted load.

    A completed batch is skipped only if its rows match those loaded. Different rows for the same date raise JobError.
    """
    completed = list_completed_batches(warehouse)
    is_completed = F.col("drop_date").isin(completed)
    loaded_checksums = _read_loaded_checksums(warehouse)
    incoming_checksums = (
        _compute_batch_checksums(feed.filter(is_completed)) if completed else {}
    )
    if conflicts := sorted(
        day
        for day, checksum in incoming_checksums.items()
        if loaded_checksums.get(day, checksum) != checksum
    ):
        raise JobError(
            f"other rows were loaded as the drop of {conflicts[0]}; give these a drop date of their own"
        )
    stage(warehouse, feed.filter(~is_completed))
    load_staged(warehouse)


def stage(warehouse: Warehouse, df: DataFrame) -> None:
    """Overwrite the voucher staging table."""
    warehouse.staging(STAGED).replace(df)


def load_staged(warehouse: Warehouse) -> None:
    """Load the staged batches into the mart, then truncate the staging table."""
    load_dimensions(warehouse)
    load_facts(warehouse)
    warehouse.staging(STAGED).truncate()


def load_dimensions(warehouse: Warehouse) -> None:
    """Insert new members from the staged rows into all six dimensions."""
    feed = vouchers.to_dimension_columns(warehouse.staging(STAGED).read())
    run_concurrently(
        warehouse.spark,
        lambda dimension: insert_new_members(
            warehouse.voucher_mart(dimension.name), dimension, feed, FEED_ORDER
        ),
        vouchers.DIMENSIONS,
    )


def load_facts(warehouse: Warehouse) -> None:
    """Record the staged batches in the ledger and upsert their facts.

    The ledger is written first because it is computed from the pre-merge facts. A batch is marked completed in the
    same commit that stores its facts, so a failure between the two writes only rewrites the same entries on retry.
    """
    staged = warehouse.staging(STAGED).read()
    dimensions = _read_dimensions(warehouse)
    facts = warehouse.voucher_mart(FACTS).create(VOUCHER_FACT | FEED_POSITION)
    facts.add_columns(staged.select(*FEED_POSITION).schema)
    completed = list_completed_batches(warehouse)
    entries = vouchers.build_load_ledger(
        staged, with_fact_key(facts.read(), dimensions["dim_producto"])
    )
    upsert_into(
        warehouse.voucher_mart(LEDGER),
        entries.filter(~F.col("drop_date").isin(completed)),
        ["drop_date"],
    )

    checksums = _compute_batch_checksums(staged)
    metadata = {
        _COMPLETED_BATCHES_KEY: sorted({*map(str, completed), *checksums}),
        _BATCH_CHECKSUMS_KEY: checksums | _read_loaded_checksums(warehouse),
    }
    merge_into(
        facts,
        vouchers.build_voucher_facts(staged, dimensions),
        vouchers.FACT_KEY,
        vouchers.latest_facts,
        metadata,
    )
    log.info("voucher drops loaded: %s", ", ".join(sorted(checksums)) or "none")


def list_batch_dates(feed: DataFrame) -> list[date]:
    """Return the feed's distinct batch dates in ascending order."""
    return sorted(
        row.drop_date for row in feed.select("drop_date").distinct().collect()
    )


def list_completed_batches(warehouse: Warehouse) -> list[date]:
    """Return the dates of the batches whose facts are committed."""
    return [
        date.fromisoformat(day)
        for day in warehouse.voucher_mart(FACTS)
        .version()
        .notes.get(_COMPLETED_BATCHES_KEY, [])
    ]


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entry from the first load of each completed batch."""
    return (
        warehouse.voucher_mart(LEDGER)
        .read()
        .filter(F.col("drop_date").isin(list_completed_batches(warehouse)))
    )


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Return the stored facts with dimension references resolved to natural keys."""
    return vouchers.denormalize_facts(
        warehouse.voucher_mart(FACTS).read(), _read_dimensions(warehouse)
    )


def _read_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        dimension.name: warehouse.voucher_mart(dimension.name).read()
        for dimension in vouchers.DIMENSIONS
    }


def _compute_batch_checksums(feed: DataFrame) -> dict[str, str]:
    """Return a checksum of each batch's rows, keyed by batch date."""
    checksum_expr = F.sum(F.xxhash64("src_seq", *VOUCHER).cast("decimal(20,0)"))
    return {
        str(day): str(checksum)
        for day, checksum in feed.groupBy("drop_date").agg(checksum_expr).collect()
    }


def _read_loaded_checksums(warehouse: Warehouse) -> dict[str, str]:
    return warehouse.voucher_mart(FACTS).version().notes.get(_BATCH_CHECKSUMS_KEY, {})

"""Streaming jobs over the raw dispatch feed.

Corrections can arrive many months late and must still be applied, so no watermark is used. Unbounded state is
therefore kept in tables rather than in operator state, and is deduplicated by arrival order, which makes the result
independent of micro-batch boundaries and processing order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.labels import HIGH_RISK_THRESHOLD
from supplymart.jobs.loading import delete_keys, split_validated_rows
from supplymart.operators.joins import skew_aware_join
from supplymart.operators.merge import cluster_by_key, semi_join, filter_to_key_range
from supplymart.operators.sizing import spread
from supplymart.operators.validation import REASON_COLUMN, RECORD_COLUMN, accepted
from supplymart.operators.versions import earliest_per_key, latest_per_key
from supplymart.plans import audit
from supplymart.plans.dispatches import (
    LINE_KEY,
    validate_for_staging,
    standardize,
    drop_missing_voucher,
)
from supplymart.plans.measures import sum_or_zero
from supplymart.risk.model import RiskModel, probability_to_score
from supplymart.schemas import EXIT_DATE, FEED_ORDER
from supplymart.sources.scratch import write_and_reload
from supplymart.streaming.batches import MicroBatch, StreamingJob, StreamStore

_DATE_COLUMNS = {
    "fecha_emision": "fec_emision_pecosa",
    "fecha_salida": EXIT_DATE,
    "fecha_conciliacion": "fec_de_conciliacion",
}
_ALERT_COLUMNS = ("src_seq", "drop_date", "n_pecosa", "codigo_destino")


def stage_lines(
    raw_df: DataFrame,
    columns: Sequence[Column | str],
    batch: MicroBatch,
    store: StreamStore,
) -> DataFrame:
    """Validate a batch's raw lines once and return the given columns of the valid lines that have a voucher.

    Rejected lines are appended to the job's `quarantine` table.
    """
    validated_df = validate_for_staging(standardize(raw_df)).select(
        *columns, REASON_COLUMN, RECORD_COLUMN
    )
    split = split_validated_rows(validated_df, f"{batch.folder}/checked")
    batch.append_to(store.table("quarantine"), split.rejected)
    return drop_missing_voucher(split.accepted)


def upsert_dispatches(feed: DataFrame, store: StreamStore) -> StreamingJob:
    """Upsert the latest version of each dispatch line into the `lines` table."""
    return StreamingJob(
        [store.start(feed, lambda batch: _merge_lines(batch, store))],
        store.table("lines"),
    )


def track_pending_reconciliation(feed: DataFrame, store: StreamStore) -> StreamingJob:
    """Track vouchers with unreconciled lines in the `pending` table. A correction can remove or restore a voucher."""
    pending_table = store.table("pending")

    def process_batch(batch: MicroBatch) -> None:
        batch_df = _merge_lines(batch, store)
        # Recompute the aggregates of every voucher in the batch so that retries are idempotent.
        in_range_df = filter_to_key_range(
            store.table("lines").read(), batch_df, "n_pecosa"
        )
        updates_df = cluster_by_key(
            _get_pending_vouchers(semi_join(in_range_df, batch_df, ["n_pecosa"])),
            ["n_pecosa"],
        )
        if pending_table.has_files():
            delete_keys(
                pending_table,
                batch_df,
                ["n_pecosa"],
                adding=pending_table.write_files(updates_df),
            )
        else:
            pending_table.append(updates_df)

    return StreamingJob([store.start(feed, process_batch)], pending_table)


def audit_totals(
    feed: DataFrame, store: StreamStore, threshold: float = audit.TOLERANCE
) -> StreamingJob:
    """Append flagged lines to the `discrepancies` table and maintain totals by issue date in `daily`.

    The totals are a streaming aggregation whose state is one row per day, regardless of how long the feed runs.
    """
    discrepancies_table = store.table("discrepancies")
    queries = [
        store.start(
            audit.find_discrepancies(feed, threshold),
            lambda batch: batch.append_to(discrepancies_table, batch.rows),
        ),
        store.start_totals(audit.compute_daily_totals(feed, threshold), "daily"),
    ]
    return StreamingJob(queries, store.table("daily"))


def alert_high_risk(
    feed: DataFrame,
    store: StreamStore,
    read_locations: Callable[[], DataFrame],
    model: RiskModel,
) -> StreamingJob:
    """Score incoming lines that are neither cancelled nor shipped, and append the high-risk ones to `alerts`.

    The location dimension is reloaded for every batch, so a running stream picks up new and enriched destinations.
    """
    alerts_table = store.table("alerts")

    def process_batch(batch: MicroBatch) -> None:
        locations_df = read_locations().select(
            "codigo_destino", "id_ubicacion", "departamento", "provincia"
        )
        lookup_df = write_and_reload(
            earliest_per_key(locations_df, ["codigo_destino"], ["id_ubicacion"]),
            f"{batch.folder}/places",
        )
        unshipped_df = write_and_reload(
            _get_unshipped_lines(spread(batch.rows, "src_seq")),
            f"{batch.folder}/waiting",
        )
        scored_df = model.predict(
            skew_aware_join(unshipped_df, lookup_df, "codigo_destino", "left")
        ).select(
            *_ALERT_COLUMNS,
            "departamento",
            probability_to_score(F.col("chance")).alias("riesgo_sal"),
        )
        batch.append_to(
            alerts_table, scored_df.filter(F.col("riesgo_sal") >= HIGH_RISK_THRESHOLD)
        )

    return StreamingJob([store.start(feed, process_batch)], alerts_table)


def _merge_lines(batch: MicroBatch, store: StreamStore) -> DataFrame:
    """Upsert the batch into the `lines` table and return its staged lines."""
    date_columns = [
        F.col(field).cast("date").alias(name) for name, field in _DATE_COLUMNS.items()
    ]
    columns = [
        *LINE_KEY,
        *FEED_ORDER,
        "codigo_destino",
        *date_columns,
        "anulados",
        "cantidades",
        "total",
    ]
    lines_df = stage_lines(spread(batch.rows, "src_seq"), columns, batch, store)
    batch.merge_into(
        store.table("lines"),
        lines_df,
        LINE_KEY,
        lambda df: latest_per_key(df, LINE_KEY, FEED_ORDER),
    )
    return lines_df


def _not_cancelled() -> Column:
    return ~F.col("anulados").eqNullSafe(True)


def _get_unshipped_lines(raw_df: DataFrame) -> DataFrame:
    return (
        accepted(validate_for_staging(standardize(raw_df)))
        .filter(_not_cancelled() & F.col(EXIT_DATE).isNull())
        .select(
            *_ALERT_COLUMNS,
            F.col("estrategias").alias("estrategia"),
            F.col("cantidades").alias("cantidad_despachada"),
            F.col("total").alias("monto_total"),
        )
    )


def _get_pending_vouchers(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.filter(
            F.col("fecha_emision").isNotNull()
            & F.col("fecha_conciliacion").isNull()
            & _not_cancelled()
        )
        .groupBy("n_pecosa")
        .agg(
            F.count("*").alias("lineas"),
            F.min("fecha_emision").alias("fecha_emision"),
            sum_or_zero("total").alias("monto_total"),
        )
    )

"""CLI commands: job wrappers that take paths as arguments."""

import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplymart import schemas
from supplymart.errors import JobError
from supplymart.functions.charsets import CHARSETS
from supplymart.jobs import (
    database,
    enrichment,
    reports,
    requests,
    source_files,
    staging,
    vouchers,
)
from supplymart.jobs import deploy as deployment
from supplymart.jobs.landing import clean_landing_folder
from supplymart.jobs.refresh import rebuild_facts, refresh_from_feed, refresh_from_files
from supplymart.plans import geography, kpis, mart_quality, operations
from supplymart.plans.audit import TOLERANCE, summarize_discrepancies
from supplymart.plans.landing import DEFAULT_RULES, CleaningRules
from supplymart.risk import analysis, training
from supplymart.risk.features import labelled_facts
from supplymart.risk.model import load_model
from supplymart.sources.database import Database
from supplymart.sources.dataset import Dataset
from supplymart.sources.feeds import read_drop, read_feed, read_in_order, read_registry
from supplymart.sources.landing import list_csv_input, list_folder
from supplymart.sources.warehouse import Warehouse
from supplymart.streaming import dispatches as streams
from supplymart.streaming.batches import StreamStore
from supplymart.streaming.landing import ingest_landing_folder
from supplymart.streaming.pairing import pair_requests_with_vouchers

REPORTS = {
    report.__name__: report
    for report in (
        kpis.lead_time_by_department,
        kpis.top_products,
        kpis.top_products_per_strategy,
        kpis.riskiest_dispatches,
        kpis.pending_reconciliation,
        kpis.risk_distribution,
        kpis.sla_compliance,
        kpis.cancellations_by_place,
        operations.critical_lots,
        operations.reconciliation_ageing,
        operations.stage_durations,
        operations.daily_backlog,
        operations.lead_time_percentiles,
        operations.distinct_reach,
        mart_quality.doubled_facts,
        mart_quality.discrepancy_exposure,
        mart_quality.price_outliers,
        analysis.alert_thresholds,
    )
}
FEED_STREAMS = {
    "lines": streams.upsert_dispatches,
    "audit": streams.audit_totals,
    "reconciliation": streams.track_pending_reconciliation,
}


def deploy(warehouse: Warehouse, data: str | None = None) -> DataFrame:
    """Create the warehouse tables and reset staging, optionally initializing an empty mart from a data directory."""
    deployment.deploy(warehouse)
    if data:
        deployment.attach_star(warehouse, Dataset(warehouse.spark, data))
    deployment.seed_unknown_members(warehouse)
    return deployment.describe(warehouse)


def clean(
    warehouse: Warehouse,
    landing: str,
    charsets: Sequence[str] = DEFAULT_RULES.charsets,
    tolerant_words: Sequence[str] = DEFAULT_RULES.tolerant_words,
) -> DataFrame:
    """Clean and archive the pending CSV files of a landing folder."""
    return clean_landing_folder(
        warehouse, landing, CleaningRules(charsets, tolerant_words)
    )


def profile(
    spark: SparkSession, feed: str, output: str, charsets: Sequence[str] = CHARSETS
) -> DataFrame:
    """Profile each column of a feed: inferred type, missing values, distinct values and samples."""
    return reports.profile_feed(read_in_order(spark, feed, charsets), output)


def audit(
    spark: SparkSession,
    feed: str,
    output: str,
    threshold: float = TOLERANCE,
    charsets: Sequence[str] = CHARSETS,
) -> DataFrame:
    """Report dispatch lines whose total differs from quantity times unit price."""
    lines = read_feed(spark, feed, charsets)
    reports.audit_totals(lines, output, threshold)
    return summarize_discrepancies(lines, threshold)


def audit_files(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = TOLERANCE,
    charsets: Sequence[str] = CHARSETS,
    strict: bool = False,
) -> DataFrame:
    """Audit totals in CSV files with varying schemas, skipping malformed files and records."""
    findings = source_files.audit_source_files(
        list_csv_input(spark, source), output, charsets, threshold, strict
    )
    return (
        findings.groupBy("file_name", "finding").count().orderBy("file_name", "finding")
    )


def standardize(
    spark: SparkSession,
    feed: str,
    output: str,
    charsets: Sequence[str] = CHARSETS,
    drop_date: date | None = None,
) -> str:
    """Export the raw dispatch feed as a standardized CSV dataset."""
    return staging.export_standard_dispatches(
        read_drop(spark, feed, schemas.RAW_DISPATCH, charsets, drop_date), output
    )


def stage(
    warehouse: Warehouse,
    standard: str | None = None,
    source: str | None = None,
    charsets: Sequence[str] = ("utf-8",),
    strict: bool = False,
) -> DataFrame | None:
    """Stage a standardized dataset, or stage the source system's 30-field files and report any that were skipped."""
    if bool(standard) == bool(source):
        raise JobError("give either --standard or --source")
    if standard:
        staging.stage_standard_csv(warehouse, standard, strict)
        return None
    source_files.stage_source_files(
        warehouse, list_csv_input(warehouse.spark, source), charsets, strict
    )
    return warehouse.report(source_files.UNLOADED_DISPATCH_FILES).read()


def stage_files(warehouse: Warehouse, landing: str, strict: bool = False) -> None:
    """Load the dispatch files of a landing folder into staging."""
    staging.stage_dispatch_files(
        warehouse, list_folder(warehouse.spark, landing), strict=strict
    )


def stage_registry(
    warehouse: Warehouse,
    registry: str,
    charsets: Sequence[str] = CHARSETS,
    strict: bool = False,
) -> None:
    """Load the facility registry into staging."""
    staging.stage_registry(
        warehouse, read_registry(warehouse.spark, registry, charsets), strict
    )


def refresh(
    warehouse: Warehouse,
    feed: str,
    registry: str,
    model: str,
    encoders: str,
    charsets: Sequence[str] = CHARSETS,
    drop_date: date | None = None,
    strict: bool = False,
    rescore: bool = False,
) -> None:
    """Load a raw dispatch feed into the mart and score it."""
    spark = warehouse.spark
    risk_model = load_model(spark, model, encoders)
    facilities = read_registry(spark, registry, charsets)
    raw_df = read_drop(spark, feed, schemas.RAW_DISPATCH, charsets, drop_date)
    refresh_from_feed(warehouse, raw_df, facilities, risk_model, strict, rescore)


def refresh_files(
    warehouse: Warehouse, landing: str, registry: str, model: str, encoders: str
) -> DataFrame:
    """Bring the pending files of a landing folder into the scored mart."""
    spark = warehouse.spark
    files = list_folder(spark, landing)
    return refresh_from_files(
        warehouse,
        files,
        read_registry(spark, registry),
        load_model(spark, model, encoders),
    )


def rebuild(warehouse: Warehouse, strict: bool = False) -> None:
    """Rebuild all dispatch facts from the staged lines."""
    rebuild_facts(warehouse, strict)


def load_vouchers(
    warehouse: Warehouse,
    feed: str,
    charsets: Sequence[str] = CHARSETS,
    drop_date: date | None = None,
) -> DataFrame:
    """Load pending batches from the voucher feed and show the ledger."""
    vouchers.load_pending_batches(
        warehouse,
        read_drop(warehouse.spark, feed, schemas.VOUCHER, charsets, drop_date),
    )
    return vouchers.read_ledger(warehouse).orderBy("drop_date")


def load_requests(
    warehouse: Warehouse,
    feed: str,
    charsets: Sequence[str] = CHARSETS,
    strict: bool = False,
) -> None:
    """Upsert the order feed into the request facts and update foreign keys for late-arriving products."""
    requests.load_requests(
        warehouse, read_drop(warehouse.spark, feed, schemas.REQUEST, charsets), strict
    )
    requests.repair_default_products(warehouse)


def load_request_files(
    warehouse: Warehouse, landing: str, strict: bool = False
) -> None:
    """Upsert the order files of a landing folder into the request facts."""
    requests.load_request_files(
        warehouse, list_folder(warehouse.spark, landing), strict
    )


def enrich(
    warehouse: Warehouse, registry: str, charsets: Sequence[str] = CHARSETS
) -> dict[str, int]:
    """Overwrite the geography columns of the mart's destinations with registry values."""
    return enrichment.enrich_locations(
        warehouse, read_registry(warehouse.spark, registry, charsets)
    )


def enrich_files(
    warehouse: Warehouse,
    source: str,
    charsets: Sequence[str] = CHARSETS,
    strict: bool = False,
) -> dict[str, int]:
    """Enrich from the registry files among CSV files with varying schemas, skipping malformed files and records."""
    files = list_csv_input(warehouse.spark, source)
    return geography.count_matches(
        source_files.enrich_from_registry_files(warehouse, files, charsets, strict)
    )


def score(warehouse: Warehouse, model: str, encoders: str) -> None:
    """Score the mart's unscored facts."""
    enrichment.score_pending(warehouse, load_model(warehouse.spark, model, encoders))


def train(warehouse: Warehouse, output: str, test_from: date) -> DataFrame:
    """Train a risk model, save it to a new directory, and show its metrics on the holdout period."""
    training.train_and_test(labelled_facts(warehouse.star()), test_from, output)
    return training.read_metrics(warehouse.spark, output)


def tune(warehouse: Warehouse, output: str) -> DataFrame:
    """Tune the risk model's tree depth with cross-validation and save the best model to a new directory."""
    return training.tune_depth(labelled_facts(warehouse.star()), output)


def retrain(warehouse: Warehouse, output: str) -> DataFrame:
    """Save one risk model per quarter of the latest year, each trained on data available before that quarter."""
    return training.retrain_quarterly(labelled_facts(warehouse.star()), output)


def check(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Validate the mart's key, not-null and string length constraints."""
    return reports.check_mart(warehouse, strict=strict)


def show(warehouse: Warehouse, report: str) -> DataFrame:
    """Compute one of the mart's reports."""
    return REPORTS[report](warehouse.star())


def trial(
    spark: SparkSession, data: str, query: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """Run any job or report from supplymart.queries on a data directory, without a warehouse."""
    return query(spark, data)


def export(warehouse: Warehouse) -> str:
    """Rebuild the denormalized dashboard table and print its file paths."""
    return "\n".join(reports.export_dashboard(warehouse).files())


def superseded(warehouse: Warehouse, table: str) -> str:
    """List a table's superseded files for manual cleanup."""
    namespace, _, name = table.rpartition("/")
    return "\n".join(warehouse.table(namespace, name).superseded_files())


def publish(warehouse: Warehouse, jdbc_url: str, strict: bool = False) -> DataFrame:
    """Publish the mart to a relational database. In strict mode, abort on any constraint violation."""
    if strict:
        reports.check_mart(warehouse, strict=True)
    return database.publish_mart(warehouse.star(), _database(warehouse.spark, jdbc_url))


def update_database(
    spark: SparkSession, jdbc_url: str, registry: str, model: str, encoders: str
) -> dict[str, int]:
    """Enrich and score a mart stored in a relational database."""
    facilities = read_registry(spark, registry)
    risk_model = load_model(spark, model, encoders)
    return database.update_mart(
        _database(spark, jdbc_url), facilities, risk_model
    ).matches


def stream_files(
    warehouse: Warehouse, landing: str, interval: str | None = None
) -> DataFrame:
    """Take each new dispatch file of a landing folder once, and keep a table of current lines."""
    return ingest_landing_folder(
        landing, StreamStore(warehouse, "files", interval)
    ).finish()


def stream_feed(
    warehouse: Warehouse, data: str, job: str, interval: str | None = None
) -> DataFrame:
    """Stream the dispatch feed to update the current lines, the audit or the unreconciled vouchers."""
    feed = Dataset(warehouse.spark, data).stream("dispatch_lines")
    return FEED_STREAMS[job](feed, StreamStore(warehouse, job, interval)).finish()


def stream_alerts(
    warehouse: Warehouse,
    data: str,
    model: str,
    encoders: str,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming dispatch lines and record high-risk alerts."""
    feed = Dataset(warehouse.spark, data).stream("dispatch_lines")
    risk_model = load_model(warehouse.spark, model, encoders)
    store = StreamStore(warehouse, "alerts", interval)
    return streams.alert_high_risk(
        feed, store, warehouse.mart("dim_ubicacion").read, risk_model
    ).finish()


def stream_pairs(
    warehouse: Warehouse, data: str, interval: str | None = None
) -> DataFrame:
    """Join the stream of order lines with the stream of voucher lines."""
    feeds = map(
        Dataset(warehouse.spark, data).stream, ("request_lines", "voucher_lines")
    )
    return pair_requests_with_vouchers(
        *feeds, StreamStore(warehouse, "pairs", interval)
    ).finish()


def _database(spark: SparkSession, url: str) -> Database:
    env_vars = {"user": "DB_USER", "password": "DB_PASSWORD"}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    return Database(spark, url, credentials)


ALL_COMMANDS = (
    deploy,
    clean,
    profile,
    audit,
    audit_files,
    standardize,
    stage,
    stage_files,
    stage_registry,
    refresh,
    refresh_files,
    rebuild,
    load_vouchers,
    load_requests,
    load_request_files,
    enrich,
    enrich_files,
    score,
    train,
    tune,
    retrain,
    check,
    show,
    trial,
    export,
    superseded,
    publish,
    update_database,
    stream_files,
    stream_feed,
    stream_alerts,
    stream_pairs,
)

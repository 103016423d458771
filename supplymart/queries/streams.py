"""Queries that run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.queries import sql_terms as sql
from supplymart.queries.audit import LINE_DIFFERENCES_SQL
from supplymart.queries.inputs import create_empty_warehouse, read, load_stored_model
from supplymart.queries.staging import STAGED_DISPATCHES_SQL
from supplymart.schemas import EXIT_DATE
from supplymart.sources.dataset import Dataset
from supplymart.streaming import dispatches
from supplymart.streaming.batches import StreamStore
from supplymart.streaming.landing import ingest_dispatch_files
from supplymart.streaming.pairing import pair_requests_with_vouchers


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).stream(name)


def _create_stream_store(spark: SparkSession, name: str) -> StreamStore:
    return StreamStore(create_empty_warehouse(spark), name)


def stream_ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed dispatch file once, keeping the latest record per dispatch line."""
    job = ingest_dispatch_files(
        _read_stream(spark, data_dir, "landing_files"),
        _create_stream_store(spark, "files"),
    )
    return job.finish().drop("file_name", "landed_at")


CURRENT_LINES_SQL = f"""
SELECT n_pecosa, codigo_siga, lotes, src_seq, codigo_destino, fec_emision_pecosa::DATE AS fecha_emision,
       {EXIT_DATE}::DATE AS fecha_salida, fec_de_conciliacion::DATE AS fecha_conciliacion, anulados, cantidades, total
FROM ({STAGED_DISPATCHES_SQL}) WHERE n_pecosa IS NOT NULL {sql.qualify_latest("n_pecosa, codigo_siga, lotes")}
"""


def stream_upsert_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and late-arriving rows from the stream, keeping the latest version of each dispatch line."""
    job = dispatches.upsert_dispatches(
        _read_stream(spark, data_dir, "dispatch_lines"),
        _create_stream_store(spark, "lines"),
    )
    return job.finish().drop("drop_date")


DAILY_AUDIT_TOTALS_SQL = f"""
SELECT {sql.day(sql.strip_whitespace("fec_emision_pecosa"))} AS fecha_emision, count(*) AS total_filas,
       count(*) FILTER (abs(diferencia) > 1) AS total_discrepancias,
       max(abs(diferencia)) FILTER (abs(diferencia) > 1) AS diferencia_maxima
FROM ({LINE_DIFFERENCES_SQL}) GROUP BY 1
"""


def stream_audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals audit on the stream, aggregating its metrics by issue date."""
    return dispatches.audit_totals(
        _read_stream(spark, data_dir, "dispatch_lines"),
        _create_stream_store(spark, "audit"),
    ).finish()


UNSHIPPED_LINE_FEATURES_SQL = f"""
SELECT src_seq, drop_date, n_pecosa, codigo_destino, departamento,
       [coalesce(d.rate, 0.5), coalesce(p.rate, 0.5), coalesce(e.rate, 0.5), coalesce(cantidades, 0)::DOUBLE,
        coalesce(total, 0)::DOUBLE] AS x
FROM ({STAGED_DISPATCHES_SQL})
     LEFT JOIN (FROM dim_ubicacion QUALIFY id_ubicacion = min(id_ubicacion) OVER (PARTITION BY codigo_destino))
          USING (codigo_destino)
     LEFT JOIN risk_rates d ON d.feature = 'departamento' AND d.category = departamento
     LEFT JOIN risk_rates p ON p.feature = 'provincia' AND p.category = provincia
     LEFT JOIN risk_rates e ON e.feature = 'estrategia' AND e.category = estrategias
WHERE anulados IS NOT TRUE AND {EXIT_DATE} IS NULL
"""

HIGH_RISK_ALERTS_SQL = f"""
SELECT * EXCLUDE (x, score), score AS riesgo_sal FROM ({sql.with_forest_score(UNSHIPPED_LINE_FEATURES_SQL)})
WHERE score >= 0.70
"""


def stream_score_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming dispatch lines, and alert on high-risk lines that have not shipped."""
    feed = _read_stream(spark, data_dir, "dispatch_lines")
    locations = read(spark, data_dir, "dim_ubicacion")
    model = load_stored_model(spark, data_dir)
    return dispatches.alert_high_risk(
        feed, _create_stream_store(spark, "alerts"), lambda: locations, model
    ).finish()


UNRECONCILED_VOUCHERS_SQL = f"""
SELECT n_pecosa, count(*) AS lineas, min(fecha_emision) AS fecha_emision,
       coalesce(sum(total), 0)::DECIMAL(26,2) AS monto_total
FROM ({CURRENT_LINES_SQL}) WHERE fecha_emision IS NOT NULL AND fecha_conciliacion IS NULL AND anulados IS NOT TRUE
GROUP BY n_pecosa
"""


def stream_pending_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the vouchers pending reconciliation as dispatch lines arrive."""
    feed = _read_stream(spark, data_dir, "dispatch_lines")
    return dispatches.track_pending_reconciliation(
        feed, _create_stream_store(spark, "reconciliation")
    ).finish()


REQUEST_VOUCHER_PAIRS_SQL = """
SELECT DISTINCT r.src_seq AS request_seq, v.src_seq AS voucher_seq, nro_pecosa, codigo_siga,
       (v.drop_date - r.drop_date)::INTEGER AS lag_days, cantidad_despachada
FROM request_lines r JOIN voucher_lines v ON nro_pecosa = nropecosa AND codigo_siga = codigosiga
WHERE abs(v.drop_date - r.drop_date) <= 62
"""


def stream_request_voucher_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and voucher streams, matching lines regardless of which side arrives first."""
    requests = _read_stream(spark, data_dir, "request_lines")
    vouchers = _read_stream(spark, data_dir, "voucher_lines")
    return pair_requests_with_vouchers(
        requests, vouchers, _create_stream_store(spark, "pairs")
    ).finish()

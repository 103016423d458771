"""Profiling of the raw dispatch feed, and checks for data quality issues that loading would mask."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs.reports import profile_feed
from supplymart.operators.profile import estimate_cardinality, profile_drift
from supplymart.plans import feed_quality
from supplymart.queries import sql_terms as sql
from supplymart.queries.inputs import read_dispatch_feed, read
from supplymart.queries.staging import STANDARD_DISPATCHES_SQL
from supplymart.schemas import EXIT_DATE, RAW_DISPATCH, STANDARD_DISPATCH
from supplymart.sources.scratch import new_folder

CLEANED_CELLS_SQL = f"""
SELECT src_seq, drop_date, columna, {sql.clean_text("cell")} AS value
FROM dispatch_lines UNPIVOT INCLUDE NULLS (cell FOR columna IN ({", ".join(RAW_DISPATCH)}))
"""

FEED_PROFILE_SQL = f"""
SELECT columna,
       CASE WHEN count(value) = 0 THEN 'SIN_DATOS (100% vacío)'
            WHEN count({sql.number("value")}) >= 0.95 * count(value) THEN 'NUMERICO'
            WHEN count({sql.day("value")}) >= 0.95 * count(value) THEN 'FECHA' ELSE 'TEXTO' END AS tipo_probable,
       count(*) - count(value) AS vacios,
       {sql.ratio("100 * (count(*) - count(value))", "count(*)", "DECIMAL(5,2)")} AS pct_vacios,
       count(DISTINCT value) AS valores_unicos,
       array_to_string((list(value ORDER BY src_seq) FILTER (is_first AND value IS NOT NULL))[:3], ' | ') AS ejemplos
FROM (SELECT *, src_seq = min(src_seq) OVER (PARTITION BY columna, value) AS is_first FROM ({CLEANED_CELLS_SQL}))
GROUP BY columna
"""


def profile_dispatch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feed's quality report: inferred type, null count, distinct count and samples per column."""
    return profile_feed(
        read(spark, data_dir, "dispatch_lines"), new_folder(spark, "reports")
    )


PROFILE_DRIFT_SQL = f"""
SELECT *, (pct_vacios - lag(pct_vacios) OVER (PARTITION BY columna ORDER BY drop_date))::DECIMAL(5,2) AS cambio_pct
FROM (SELECT drop_date, columna, count(*) AS filas, count(*) - count(value) AS vacios,
             count(DISTINCT value) AS valores_unicos, {sql.ratio("100 * vacios", "filas", "DECIMAL(5,2)")} AS pct_vacios
      FROM ({CLEANED_CELLS_SQL}) GROUP BY drop_date, columna)
"""


def profile_drift_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each column's null rate and cardinality across drops to detect broken exports."""
    return profile_drift(
        read_dispatch_feed(spark, data_dir), list(RAW_DISPATCH), "drop_date"
    )


EXACT_CARDINALITY_SQL = f"""
SELECT columna, count(*) - count(value) AS vacios, count(DISTINCT value) AS valores_unicos
FROM ({CLEANED_CELLS_SQL}) GROUP BY columna
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts per column, as a cheap profile for very large drops."""
    return estimate_cardinality(read_dispatch_feed(spark, data_dir), list(RAW_DISPATCH))


CODE_NAME_CONFLICTS_SQL = f"""
SELECT entidad, codigo, nombre, count(*) AS lineas, count(*) OVER code AS nombres,
       row_number() OVER (code ORDER BY min((drop_date, src_seq))) = 1 AS is_first
FROM (SELECT drop_date, src_seq, unnest(['destino', 'producto']) AS entidad,
             {sql.clean_text("unnest([codigo_destino, codigo_siga])")} AS codigo,
             {sql.clean_text("unnest([punto_destino, producto])")} AS nombre FROM dispatch_lines)
WHERE codigo IS NOT NULL AND nombre IS NOT NULL
GROUP BY entidad, codigo, nombre WINDOW code AS (PARTITION BY entidad, codigo) QUALIFY nombres > 1
"""


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination and product codes that map to multiple names. Dimensions keep only the first name."""
    return feed_quality.find_code_name_conflicts(read_dispatch_feed(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
SELECT n_pecosa, codigo_siga, lotes, count(*) AS row_count, count(DISTINCT content) AS versions,
       count(DISTINCT drop_date) AS drops, max(contents_in_drop) > 1 AS conflict_in_drop,
       last(src_seq ORDER BY drop_date, src_seq) AS winning_seq
FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY n_pecosa, codigo_siga, lotes, drop_date) AS contents_in_drop
      FROM (SELECT *, ({", ".join(STANDARD_DISPATCH)}) AS content FROM ({STANDARD_DISPATCHES_SQL})))
WHERE n_pecosa IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def repeated_dispatch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the feed, distinguishing exact duplicates from conflicting versions."""
    return feed_quality.find_duplicate_keys(read_dispatch_feed(spark, data_dir))


CORRECTION_LOG_SQL = f"""
SELECT src_seq, field, drop_date, lag(src_seq) OVER history AS previous_seq, lag(new_value) OVER history AS old_value,
       new_value
FROM (SELECT * REPLACE (anulados::VARCHAR AS anulados) FROM ({STANDARD_DISPATCHES_SQL}) WHERE n_pecosa IS NOT NULL)
     UNPIVOT INCLUDE NULLS (new_value FOR field IN (
         codigo_destino, cantidades, precio_unitario, total, {EXIT_DATE}, fec_de_conciliacion, anulados))
WINDOW history AS (PARTITION BY n_pecosa, codigo_siga, lotes, field ORDER BY drop_date, src_seq)
QUALIFY previous_seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


def dispatch_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log of the corrections that the mart applies in place."""
    return feed_quality.build_correction_log(read_dispatch_feed(spark, data_dir))


FEED_DATES_SQL = f"""
SELECT src_seq, {sql.day("COLUMNS('^fec')")}
FROM (SELECT src_seq, {sql.strip_whitespace("COLUMNS('^fec')")} FROM dispatch_lines)
"""

DATE_ORDER_ERRORS_SQL = f"""
SELECT src_seq, rule, days::INTEGER AS days
FROM (SELECT src_seq, fec_pedido - fec_creacion_cd AS order_before_creation,
             fec_emision_pecosa - fec_pedido AS issue_before_order,
             fecha_cargo_pecosa - fec_emision_pecosa AS receipt_before_issue,
             {EXIT_DATE} - fec_emision_pecosa AS exit_before_issue,
             fec_de_conciliacion - fec_emision_pecosa AS reconciliation_before_issue,
             fec_vencimiento - fec_emision_pecosa AS expiry_before_issue
      FROM ({FEED_DATES_SQL})) UNPIVOT (days FOR rule IN (COLUMNS('_before_')))
WHERE days < 0
"""


def date_order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with out-of-order dates, which indicate data entry errors at the source."""
    return feed_quality.find_date_order_errors(read_dispatch_feed(spark, data_dir))


DESTINATION_GROUPS_SQL = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT DISTINCT {sql.clean_text("codigo_destino")} AS code, {sql.normalize_name("punto_destino")} AS name
    FROM (SELECT DISTINCT codigo_destino, punto_destino FROM dispatch_lines) WHERE code IS NOT NULL),
reach (code, other) AS (
    SELECT code, code FROM named
    UNION
    SELECT reach.code, b.code
    FROM reach JOIN named a ON a.code = other JOIN named b ON b.name = a.name AND a.name <> '')
SELECT code AS codigo_destino, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY code
"""


def destination_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group destination codes linked by shared names to find recoded facilities the dimension would duplicate."""
    return feed_quality.group_linked_destinations(
        read(spark, data_dir, "dispatch_lines")
    )

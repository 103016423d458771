"""Monetary audit queries: line totals in the raw feed, and totals and prices in the mart."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs import source_files
from supplymart.jobs.reports import audit_totals
from supplymart.jobs.staging import export_standard_dispatches
from supplymart.plans import audit, mart_quality
from supplymart.queries import sql_terms as sql
from supplymart.queries.inputs import read, read_stored_star
from supplymart.queries.staging import STANDARD_DISPATCHES_SQL
from supplymart.sources.csv_files import MISSING_TOKENS, read_text_csv
from supplymart.sources.landing import filter_csv_files
from supplymart.sources.scratch import new_folder

_QUANTITY, _PRICE, _TOTAL = (
    f"coalesce({sql.number(sql.strip_whitespace(name))}, 0)"
    for name in ("cantidades", "precio_unitario", "total")
)

LINE_DIFFERENCES_SQL = f"""
SELECT *, {sql.round_to_hundredths(f"{_TOTAL} - total_calculado")} AS diferencia
FROM (SELECT *, {sql.round_to_hundredths(f"{_QUANTITY} * {_PRICE}")} AS total_calculado FROM dispatch_lines)
"""

DISCREPANCIES_SQL = f"""
SELECT src_seq, n_pecosa, codigo_destino, codigo_siga, cantidades, precio_unitario, total, total_calculado, diferencia
FROM ({LINE_DIFFERENCES_SQL}) WHERE abs(diferencia) > 1
"""


def audit_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines whose total differs from quantity times unit price by more than 1.0."""
    discrepancies = audit_totals(
        read(spark, data_dir, "dispatch_lines"), new_folder(spark, "reports")
    )
    return discrepancies.select(
        "src_seq",
        "n_pecosa",
        "codigo_destino",
        "codigo_siga",
        "cantidades",
        "precio_unitario",
        "total",
        "total_calculado",
        "diferencia",
    )


_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

EXPORTED_DISCREPANCIES_SQL = f"""
WITH exported AS (SELECT if(COLUMNS(*)::VARCHAR IN ({_MISSING_TOKENS_SQL}), NULL, COLUMNS(*)::VARCHAR) AS "\\0"
                  FROM ({STANDARD_DISPATCHES_SQL}))
FROM (WITH dispatch_lines AS (FROM exported) FROM ({LINE_DIFFERENCES_SQL}) WHERE abs(diferencia) > 1)
"""


def audit_exported_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the standardised CSV export, reading it as strings as consumers do, and return the full report."""
    export_dir = new_folder(spark, "exports")
    export_path = export_standard_dispatches(
        read(spark, data_dir, "dispatch_lines"), export_dir
    )
    # Standardisation removes embedded line breaks, so multiline parsing is not needed.
    return audit_totals(
        read_text_csv(spark, export_path, line_breaks=False), export_dir
    )


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the totals in the raw landing CSV files and return one result per record."""
    files = filter_csv_files(read(spark, data_dir, "landing_files"))
    audit_results = source_files.audit_source_files(files, new_folder(spark, "reports"))
    return audit_results.drop("file_name", "landed_at").withColumnRenamed(
        "record_no", "source_record_no"
    )


AUDIT_SUMMARY_SQL = f"""
SELECT count(*) AS total_filas, count(size) AS total_discrepancias,
       if(count(*) = 0, 0, 100 * count(size) / count(*)) AS pct_discrepancias,
       max(size) AS diferencia_maxima, avg(size) AS diferencia_promedio
FROM (SELECT if(abs(diferencia) > 1, abs(diferencia), NULL) AS size FROM ({LINE_DIFFERENCES_SQL}))
"""


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the line totals audit."""
    return audit.summarize_discrepancies(read(spark, data_dir, "dispatch_lines"))


DISCREPANCY_EXPOSURE_SQL = """
SELECT estrategia, responsable_coordinacion, count(*) AS despachos, count(*) FILTER (abs(d) > 1) AS discrepancias,
       coalesce(sum(d) FILTER (d > 1), 0)::DECIMAL(30,2) AS exceso,
       coalesce(sum(-d) FILTER (d < -1), 0)::DECIMAL(30,2) AS defecto
FROM (SELECT *, coalesce(monto_total, 0)
                - round(coalesce(cantidad_despachada::DECIMAL(20,0) * precio_unitario, 0), 2) AS d
      FROM fact_distribucion LEFT JOIN dim_estrategia USING (id_estrategia) WHERE NOT anulado)
GROUP BY ALL
"""


def discrepancy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts by which mart totals are overstated and understated, per programme and coordinator."""
    return mart_quality.discrepancy_exposure(read_stored_star(spark, data_dir))


DUPLICATE_FACTS_SQL = """
SELECT first_id, nro_pecosa, id_producto, nro_lote, copies,
       ((copies - 1) * monto_total)::DECIMAL(24,2) AS monto_duplicado
FROM (SELECT * EXCLUDE (id_hecho, riesgo_sal), min(id_hecho) AS first_id, count(*) AS copies
      FROM fact_distribucion GROUP BY ALL)
WHERE copies > 1
"""


def doubled_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact rows stored under different ids, and the amount by which they inflate report totals."""
    return mart_quality.doubled_facts(read_stored_star(spark, data_dir))


PRICE_OUTLIERS_SQL = """
WITH priced AS (
    SELECT id_hecho, codigo_siga, precio_unitario FROM fact_distribucion JOIN dim_producto USING (id_producto)
    WHERE precio_unitario > 0),
usual AS (
    SELECT codigo_siga, list(precio_unitario ORDER BY precio_unitario)[(count(*) + 1) // 2] AS precio_mediano
    FROM priced GROUP BY codigo_siga)
SELECT *, if(precio_unitario > precio_mediano, 'ALTO', 'BAJO') AS direccion
FROM priced JOIN usual USING (codigo_siga)
WHERE precio_unitario > 3 * precio_mediano OR 3 * precio_unitario < precio_mediano
"""


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose unit price is over three times, or under a third of, the product's median."""
    return mart_quality.price_outliers(read_stored_star(spark, data_dir))

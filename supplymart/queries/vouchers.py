"""Queries for the voucher feed and its star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.jobs import vouchers as voucher_load
from supplymart.operators.merge import detect_changes
from supplymart.plans import vouchers
from supplymart.queries import sql_terms as sql
from supplymart.queries.inputs import (
    create_empty_warehouse,
    split_history_and_latest_drop,
    read,
)

VOUCHER_FACTS_SQL = f"""
SELECT nro_pecosa, codigo_siga, fecha_pecosa, cod_ue, ruc_proveedor,
       if(es_refrigerado = 1, 'REFRIGERADO', 'CARGA SECA') AS condicion_frio,
       if(v.meta IS NULL, NULL, v.estrategia) AS estrategia, if(v.estrategia IS NULL, NULL, v.meta) AS meta,
       cantidad_despachada, (fecha_pecosa - fecha_creacion_registro)::INTEGER AS lead_time_dias
FROM voucher_lines v WHERE nro_pecosa IS NOT NULL AND fecha_creacion_registro IS NOT NULL
{sql.qualify_latest("nro_pecosa, codigo_siga")}
"""


def load_voucher_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the voucher feed into an empty six-dimension star schema, and return the facts with their natural keys."""
    warehouse = create_empty_warehouse(spark)
    voucher_load.load_pending_batches(warehouse, read(spark, data_dir, "voucher_lines"))
    return voucher_load.read_facts(warehouse)


CHANGED_VOUCHER_FACTS_SQL = sql.changed_by_latest_drop(
    VOUCHER_FACTS_SQL, "voucher_lines", "nro_pecosa, codigo_siga"
)


def upsert_by_voucher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, upsert the latest monthly batch, and return the inserted or updated voucher facts."""
    warehouse = create_empty_warehouse(spark)
    snapshots = []
    for split_df in split_history_and_latest_drop(spark, data_dir, "voucher_lines"):
        voucher_load.load_pending_batches(warehouse, split_df)
        snapshots.append(voucher_load.read_facts(warehouse))
    return detect_changes(*snapshots, vouchers.LINE_KEY)


DROP_LEDGER_SQL = f"""
WITH lines AS (SELECT *, nro_pecosa IS NOT NULL AND fecha_creacion_registro IS NOT NULL AS usable FROM voucher_lines),
drops AS (
    SELECT drop_date AS day, count(*) AS rows_read, count(*) FILTER (NOT usable) AS rows_skipped,
           count(DISTINCT (nro_pecosa, codigo_siga)) FILTER (usable) AS keys FROM lines GROUP BY 1),
totals AS (
    SELECT day, count(*) AS facts, sum(cantidad_despachada) AS units
    FROM (SELECT * FROM drops JOIN lines ON drop_date <= day AND usable {sql.qualify_latest("day, nro_pecosa, codigo_siga")})
    GROUP BY day)
SELECT day AS drop_date, rows_read, rows_skipped,
       coalesce(facts, 0) - coalesce(lag(facts) OVER (ORDER BY day), 0) AS facts_inserted,
       keys - facts_inserted AS facts_updated, coalesce(facts, 0) AS facts_total,
       coalesce(units, 0)::BIGINT AS units_total
FROM drops LEFT JOIN totals USING (day)
"""


def resume_voucher_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the middle batch's dimension and fact loads, resume, and return the load ledger."""
    warehouse = create_empty_warehouse(spark)
    feed = read(spark, data_dir, "voucher_lines")
    if batch_dates := voucher_load.list_batch_dates(feed):
        failed_batch_date = batch_dates[len(batch_dates) // 2]
        voucher_load.load_pending_batches(
            warehouse, feed.filter(F.col("drop_date") < failed_batch_date)
        )
        voucher_load.stage(
            warehouse, feed.filter(F.col("drop_date") == failed_batch_date)
        )
        voucher_load.load_dimensions(warehouse)
    voucher_load.load_pending_batches(warehouse, feed)
    return voucher_load.read_ledger(warehouse)


SUPPLIER_LEAD_TIMES_SQL = f"""
SELECT ruc_proveedor, condicion_frio, count(*) AS despachos, coalesce(sum(cantidad_despachada), 0)::BIGINT AS unidades,
       avg(lead_time_dias) AS lead_time_promedio, count(*) FILTER (lead_time_dias < 0) AS negativos
FROM ({VOUCHER_FACTS_SQL}) GROUP BY ALL
"""


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and lead time (days from order creation to voucher) per supplier and storage condition."""
    return vouchers.compute_supplier_lead_times(read(spark, data_dir, "voucher_lines"))

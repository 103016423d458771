"""Reporting queries for warehouse operations."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.plans import operations
from supplymart.queries.inputs import read_stored_star
from supplymart.queries.kpis import DATED_FACTS_SQL, SHIPPED_FACTS_SQL

CRITICAL_LOTS_SQL = """
SELECT codigo_siga, nro_lote, count(*) AS despachos, count(*) FILTER (dias_vida_util_lote_emision < 0) AS vencidos,
       count(DISTINCT id_ubicacion) AS destinos, coalesce(sum(cantidad_despachada), 0)::BIGINT AS unidades,
       min(dias_vida_util_lote_emision) AS vida_util_minima, max(riesgo_sal) AS riesgo_maximo
FROM fact_distribucion JOIN dim_producto USING (id_producto)
WHERE NOT anulado AND nro_lote IS NOT NULL AND (dias_vida_util_lote_emision < 180 OR riesgo_sal >= 0.70)
GROUP BY ALL
"""


def critical_shelf_life_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots dispatched with under 180 days of shelf life or a high risk score."""
    return operations.critical_lots(read_stored_star(spark, data_dir))


RECONCILIATION_AGEING_SQL = """
SELECT responsable_coordinacion,
       CASE WHEN age > 365 THEN '366+' WHEN age > 180 THEN '181-365' WHEN age > 90 THEN '91-180'
            WHEN age > 30 THEN '31-90' ELSE '0-30' END AS tramo,
       count(*) AS despachos, count(DISTINCT nro_pecosa) AS pecosas,
       coalesce(sum(monto_total), 0)::DECIMAL(24,2) AS monto_total, min(fecha) AS fecha_mas_antigua
FROM (SELECT *, max(fecha) OVER () - fecha AS age
      FROM fact_distribucion JOIN dim_tiempo ON id_tiempo = id_fecha_emision_pecosa)
WHERE id_fecha_conciliacion = -1 AND NOT anulado GROUP BY 1, 2
"""


def reconciliation_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unreconciled dispatches by coordinator and ageing bucket to show where follow-up is overdue."""
    return operations.reconciliation_ageing(read_stored_star(spark, data_dir))


STAGE_DURATIONS_SQL = f"""
SELECT mes, etapa, count(*) AS despachos, count(*) FILTER (days < 0) AS negativos, avg(days) AS dias_promedio,
       max(days)::INTEGER AS dias_maximo
FROM (SELECT strftime(fecha_emision_pecosa, '%Y-%m') AS mes,
             unnest(['pedido_emision', 'emision_cargo', 'emision_salida', 'salida_conciliacion']) AS etapa,
             unnest([fecha_emision_pecosa - fecha_pedido, fecha_cargo_pecosa - fecha_emision_pecosa,
                     fecha_salida_almacen - fecha_emision_pecosa, fecha_conciliacion - fecha_salida_almacen]) AS days
      FROM ({DATED_FACTS_SQL}) WHERE NOT anulado)
WHERE mes IS NOT NULL AND days IS NOT NULL GROUP BY ALL
"""


def stage_durations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise durations between order, voucher issue, receipt, warehouse exit and reconciliation, per month."""
    return operations.stage_durations(read_stored_star(spark, data_dir))


DAILY_BACKLOG_SQL = f"""
WITH stays AS (
    SELECT estrategia, fecha_emision_pecosa AS issued, coalesce(fecha_salida_almacen, 'infinity') AS exited, monto_total
    FROM ({DATED_FACTS_SQL}) JOIN dim_estrategia USING (id_estrategia) WHERE NOT anulado AND issued IS NOT NULL),
days AS (
    SELECT estrategia, unnest((SELECT generate_series(min(issued), max(issued), INTERVAL 1 DAY) FROM stays))::DATE fecha
    FROM (SELECT DISTINCT estrategia FROM stays))
SELECT d.estrategia, fecha, count(issued) AS abiertos, count(*) FILTER (fecha - issued > 30) AS fuera_de_plazo,
       coalesce(sum(monto_total), 0)::DECIMAL(24,2) AS monto_abierto
FROM days d LEFT JOIN stays s ON d.estrategia IS NOT DISTINCT FROM s.estrategia AND issued <= fecha AND fecha < exited
GROUP BY ALL
"""


def daily_warehouse_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines issued but not yet shipped, and how many are overdue, per programme and day."""
    return operations.daily_backlog(read_stored_star(spark, data_dir))


SORTED_LEAD_TIMES_SQL = f"""
SELECT departamento, estrategia, list(days ORDER BY days) AS lead_times
FROM ({SHIPPED_FACTS_SQL}) JOIN dim_ubicacion USING (id_ubicacion) JOIN dim_estrategia USING (id_estrategia)
GROUP BY ALL
"""


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of days from issue to exit, per department and programme."""
    return operations.lead_time_percentiles(read_stored_star(spark, data_dir))


EXACT_REACH_SQL = """
SELECT estrategia, periodo, count(*) AS despachos, count(DISTINCT nro_pecosa) AS pecosas,
       count(DISTINCT id_ubicacion) AS destinos
FROM (SELECT *, unnest([strftime(fecha, '%Y-%m'), strftime(fecha, '%Y'), 'TOTAL']) AS periodo
      FROM fact_distribucion JOIN dim_estrategia USING (id_estrategia)
           JOIN dim_tiempo ON id_tiempo = id_fecha_emision_pecosa
      WHERE NOT anulado)
GROUP BY ALL
"""


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct voucher and destination counts per programme, by month, by year and overall."""
    return operations.distinct_reach(read_stored_star(spark, data_dir))

"""Queries for the dashboard's KPIs and data extract."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs.reports import export_dashboard
from supplymart.plans import kpis
from supplymart.queries import sql_terms as sql
from supplymart.queries.inputs import read_stored_star, create_warehouse_with_mart

SHIPPED_FACTS_SQL = """
SELECT f.*, i.fecha AS issued, x.fecha AS exited, x.fecha - i.fecha AS days
FROM fact_distribucion f JOIN dim_tiempo i ON i.id_tiempo = id_fecha_emision_pecosa
     JOIN dim_tiempo x ON x.id_tiempo = id_fecha_salida_almacen
WHERE NOT anulado
"""

LEAD_TIME_BY_DEPARTMENT_SQL = f"""
SELECT departamento, count(*) AS total_despachos, sum(monto_total)::DECIMAL(24,2) AS monto_total_distribuido,
       {sql.ratio("sum(days)", "count(*)", "DECIMAL(12,2)")} AS lead_time_promedio_dias,
       count(*) FILTER (anulado) AS total_pedidos_anulados
FROM ({SHIPPED_FACTS_SQL}) JOIN dim_ubicacion USING (id_ubicacion)
GROUP BY departamento ORDER BY monto_total_distribuido DESC NULLS FIRST
"""


def kpi_lead_time_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatch count, total amount and mean days from voucher issue to warehouse exit, per department."""
    return kpis.lead_time_by_department(read_stored_star(spark, data_dir))


PRODUCT_TOTALS_SQL = """
SELECT estrategia, codigo_sismed, descripcion AS producto, sum(cantidad_despachada)::BIGINT AS unidades_totales,
       sum(monto_total)::DECIMAL(24,2) AS inversion_total
FROM fact_distribucion JOIN dim_producto USING (id_producto) JOIN dim_estrategia USING (id_estrategia) GROUP BY ALL
"""

TOP_PRODUCTS_SQL = f"""
{PRODUCT_TOTALS_SQL} ORDER BY unidades_totales DESC NULLS FIRST, estrategia, codigo_sismed, producto LIMIT 10
"""


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (programme, product) pairs by units dispatched."""
    return kpis.top_products(read_stored_star(spark, data_dir))


TOP_PRODUCTS_PER_STRATEGY_SQL = f"""
SELECT estrategia, row_number() OVER ranking::INTEGER AS posicion, codigo_sismed, producto,
       coalesce(unidades_totales, 0) AS unidades_totales, coalesce(inversion_total, 0) AS inversion_total
FROM ({PRODUCT_TOTALS_SQL})
WINDOW ranking AS (PARTITION BY estrategia ORDER BY coalesce(unidades_totales, 0) DESC, codigo_sismed, producto)
QUALIFY posicion <= 10
"""


def top_products_per_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units dispatched within each programme."""
    return kpis.top_products_per_strategy(read_stored_star(spark, data_dir))


RISKIEST_DISPATCHES_SQL = f"""
SELECT id_hecho, nro_pecosa, nro_lote, descripcion AS producto, punto_destino, dias_vida_util_lote_emision, riesgo_sal,
       {sql.risk_band("riesgo_sal")} AS categoria_riesgo_sla
FROM fact_distribucion JOIN dim_producto USING (id_producto) JOIN dim_ubicacion USING (id_ubicacion)
WHERE riesgo_sal IS NOT NULL ORDER BY riesgo_sal DESC, id_hecho LIMIT 20
"""


def kpi_risk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 dispatches by risk score."""
    return kpis.riskiest_dispatches(read_stored_star(spark, data_dir))


PENDING_RECONCILIATION_SQL = """
SELECT id_hecho, nro_pecosa, nro_cd, responsable_coordinacion, fecha AS fecha_emision, monto_total
FROM fact_distribucion JOIN dim_tiempo ON id_tiempo = id_fecha_emision_pecosa
WHERE id_fecha_conciliacion = -1 AND NOT anulado ORDER BY fecha, id_hecho
"""


def kpi_pending_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active dispatches pending reconciliation, oldest first."""
    return kpis.pending_reconciliation(read_stored_star(spark, data_dir))


RISK_DISTRIBUTION_SQL = f"""
SELECT {sql.risk_band("riesgo_sal")} AS categoria_riesgo_sla, count(*) AS despachos,
       count(*) / (SELECT count(riesgo_sal) FROM fact_distribucion) AS proporcion,
       sum(monto_total)::DECIMAL(24,2) AS monto_total
FROM fact_distribucion WHERE riesgo_sal IS NOT NULL GROUP BY 1
"""


def kpi_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of scored dispatches in each risk band."""
    return kpis.risk_distribution(read_stored_star(spark, data_dir))


SLA_COMPLIANCE_SQL = f"""
SELECT eje, miembro, count(*) AS despachos, count(*) FILTER (days <= 30) AS a_tiempo,
       a_tiempo / despachos AS cumplimiento
FROM (SELECT days, unnest(['departamento', 'producto', 'estrategia', 'mes', 'total']) AS eje,
             unnest([departamento, codigo_siga, estrategia, strftime(issued, '%Y-%m'), 'TOTAL']) AS miembro
      FROM ({SHIPPED_FACTS_SQL}) LEFT JOIN dim_ubicacion USING (id_ubicacion)
           LEFT JOIN dim_producto USING (id_producto) LEFT JOIN dim_estrategia USING (id_estrategia))
GROUP BY eje, miembro
"""


def kpi_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day SLA compliance of shipped lines, overall and by department, product, programme and month."""
    return kpis.sla_compliance(read_stored_star(spark, data_dir))


CANCELLATIONS_BY_LOCATION_SQL = """
SELECT nivel, if(nivel >= 1, departamento, NULL) AS departamento, if(nivel >= 2, provincia, NULL) AS provincia,
       if(nivel >= 3, distrito, NULL) AS distrito, count(*) AS despachos, count(*) FILTER (anulado) AS anulados,
       coalesce(sum(monto_total), 0)::DECIMAL(24,2) AS monto_total,
       coalesce(sum(monto_total) FILTER (anulado), 0)::DECIMAL(24,2) AS monto_anulado
FROM (SELECT *, unnest([0, 1, 2, 3]) AS nivel FROM fact_distribucion JOIN dim_ubicacion USING (id_ubicacion))
GROUP BY 1, 2, 3, 4
"""


def cancellations_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dispatches and cancellations at district, province, department and national level."""
    return kpis.cancellations_by_place(read_stored_star(spark, data_dir))


DATED_FACTS_SQL = """
SELECT *,
       (SELECT fecha FROM dim_tiempo WHERE id_tiempo = id_fecha_pedido) AS fecha_pedido,
       (SELECT fecha FROM dim_tiempo WHERE id_tiempo = id_fecha_emision_pecosa) AS fecha_emision_pecosa,
       (SELECT fecha FROM dim_tiempo WHERE id_tiempo = id_fecha_cargo_pecosa) AS fecha_cargo_pecosa,
       (SELECT fecha FROM dim_tiempo WHERE id_tiempo = id_fecha_salida_almacen) AS fecha_salida_almacen,
       (SELECT fecha FROM dim_tiempo WHERE id_tiempo = id_fecha_vencimiento) AS fecha_vencimiento,
       (SELECT fecha FROM dim_tiempo WHERE id_tiempo = id_fecha_conciliacion) AS fecha_conciliacion,
       (SELECT fecha FROM dim_tiempo WHERE id_tiempo = id_fecha_anulacion) AS fecha_anulacion
FROM fact_distribucion
"""

DASHBOARD_EXTRACT_SQL = f"""
SELECT id_hecho, nro_pecosa, codigo_siga, descripcion AS producto, punto_destino, departamento, provincia, latitud,
       longitud, estrategia, COLUMNS('^fecha_'), anulado, cantidad_despachada, monto_total, riesgo_sal
FROM ({DATED_FACTS_SQL}) JOIN dim_producto USING (id_producto) JOIN dim_ubicacion USING (id_ubicacion)
     JOIN dim_estrategia USING (id_estrategia)
"""


def export_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a single denormalised table for the dashboard."""
    return export_dashboard(create_warehouse_with_mart(spark, data_dir)).read()

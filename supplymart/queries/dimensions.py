"""Dimension load queries. New members' surrogate keys are not determined by the data, so the SQL omits them."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs import refresh
from supplymart.jobs.loading import insert_new_members
from supplymart.operators.cleaning import clean_columns
from supplymart.operators.keys import with_stored_id
from supplymart.operators.merge import Dimension
from supplymart.plans import calendar, dispatch_mart, vouchers
from supplymart.queries import sql_terms as sql
from supplymart.queries.feed_quality import FEED_DATES_SQL
from supplymart.queries.inputs import (
    create_empty_warehouse,
    read,
    create_warehouse_with_mart,
)
from supplymart.schemas import EXIT_DATE, FEED_ORDER


def _read_voucher_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return vouchers.to_dimension_columns(read(spark, data_dir, "voucher_lines"))


def _extend_stored_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, feed: DataFrame
) -> DataFrame:
    table = create_warehouse_with_mart(spark, data_dir).mart(dimension.name)
    existing_members = table.read()
    insert_new_members(table, dimension, feed, FEED_ORDER)
    return with_stored_id(table.read(), existing_members, dimension.id_column)


def _build_new_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    table = create_empty_warehouse(spark).voucher_mart(dimension.name)
    insert_new_members(
        table, dimension, _read_voucher_members(spark, data_dir), FEED_ORDER
    )
    return table.read()


EXTENDED_PRODUCTS_SQL = f"""
SELECT * RENAME (id_producto AS stored_id) FROM dim_producto
UNION ALL
SELECT NULL, codigo_siga, codigo_sismed, descripcion_producto
FROM voucher_lines ANTI JOIN dim_producto USING (codigo_siga)
WHERE codigo_siga IS NOT NULL {sql.qualify_earliest("codigo_siga")}
"""


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from the voucher feed into the existing dimension."""
    return _extend_stored_dimension(
        spark,
        data_dir,
        dispatch_mart.PRODUCT_DIM,
        _read_voucher_members(spark, data_dir),
    )


EXTENDED_LOCATIONS_SQL = f"""
SELECT * RENAME (id_ubicacion AS stored_id) FROM dim_ubicacion
UNION ALL BY NAME
SELECT codigo_destino, disa_diresa, punto_destino
FROM (SELECT src_seq, drop_date, {sql.clean_text("COLUMNS('^(codigo_destino|disa_diresa|punto_destino)')")}
      FROM dispatch_lines) ANTI JOIN dim_ubicacion USING (codigo_destino)
WHERE codigo_destino IS NOT NULL {sql.qualify_earliest("codigo_destino")}
"""


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new raw feed destinations into the existing dimension, leaving geography null until enrichment."""
    feed = clean_columns(
        read(spark, data_dir, "dispatch_lines"),
        ["codigo_destino", "disa_diresa", "punto_destino"],
    )
    return _extend_stored_dimension(spark, data_dir, dispatch_mart.LOCATION_DIM, feed)


EXTENDED_STRATEGIES_SQL = """
SELECT * RENAME (id_estrategia AS stored_id) FROM dim_estrategia
UNION ALL BY NAME
(SELECT estrategia, meta FROM voucher_lines WHERE estrategia IS NOT NULL
 EXCEPT SELECT estrategia, meta FROM dim_estrategia)
"""


def load_dim_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new (programme, budget line) pairs from the voucher feed into the existing dimension."""
    return _extend_stored_dimension(
        spark,
        data_dir,
        vouchers.BUDGET_LINE_DIM,
        _read_voucher_members(spark, data_dir),
    )


SUPPLIERS_SQL = f"""
SELECT ruc_proveedor, nombre_proveedor AS razon_social, drop_date AS first_drop
FROM voucher_lines WHERE ruc_proveedor IS NOT NULL {sql.qualify_earliest("ruc_proveedor")}
"""


def load_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension, assigning lower surrogate keys to suppliers from earlier drops."""
    return _build_new_dimension(spark, data_dir, vouchers.SUPPLIER_DIM)


VOUCHER_DAYS_SQL = f"""
SELECT fecha_pecosa AS fecha, anio_pecosa AS anio, rpad(monthname(fecha_pecosa), 9, ' ') AS mes
FROM voucher_lines WHERE fecha_pecosa IS NOT NULL {sql.qualify_earliest("fecha_pecosa")}
"""


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voucher mart's date dimension from voucher issue dates."""
    return _build_new_dimension(spark, data_dir, vouchers.DATE_DIM)


VOUCHER_LOCATIONS_SQL = f"""
SELECT cod_ue, departamento, provincia, distrito, categoria_establecimiento, coordenada_norte, coordenada_este
FROM voucher_lines WHERE cod_ue IS NOT NULL {sql.qualify_earliest("cod_ue")}
"""


def load_dim_voucher_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voucher mart's location dimension, taking geography and category from the feed."""
    return _build_new_dimension(spark, data_dir, vouchers.PLACES)


STORAGE_CONDITIONS_SQL = """
SELECT DISTINCT if(es_refrigerado = 1, 'REFRIGERADO', 'CARGA SECA') AS condicion_frio FROM voucher_lines
"""


def load_dim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voucher mart's storage condition dimension."""
    return _build_new_dimension(spark, data_dir, vouchers.STORAGE_DIM)


_CALENDAR_FROM_SPANS_SQL = """
SELECT strftime(fecha, '%Y%m%d')::BIGINT AS id_tiempo, fecha, year(fecha)::INTEGER AS anio,
       month(fecha)::INTEGER AS mes_num,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre',
        'Diciembre'][month(fecha)] AS mes_nombre,
       quarter(fecha)::INTEGER AS trimestre,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)] AS dia_semana
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS fecha FROM spans)
"""

VOUCHER_CALENDAR_SQL = f"""
WITH spans AS (SELECT min(fecha_pecosa) AS first_day, max(fecha_pecosa) AS last_day FROM voucher_lines)
{_CALENDAR_FROM_SPANS_SQL}
"""


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension from the earliest to the latest voucher issue date."""
    return calendar.build_calendar(
        read(spark, data_dir, "voucher_lines"), "fecha_pecosa"
    )


MISSING_DAYS_SQL = f"""
WITH spans AS (
    SELECT make_date(y, 1, 1) AS first_day, make_date(y, 12, 31) AS last_day
    FROM (SELECT DISTINCT year(unnest([fec_pedido, fec_emision_pecosa, fecha_cargo_pecosa, {EXIT_DATE}, fec_vencimiento,
                                       fec_de_conciliacion, fec_anulacion_de_pecosa])) AS y FROM ({FEED_DATES_SQL})))
FROM ({_CALENDAR_FROM_SPANS_SQL}) ANTI JOIN dim_tiempo USING (id_tiempo)
"""


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to fully cover each year in the dispatch feed, and return the inserted rows."""
    warehouse = create_warehouse_with_mart(spark, data_dir)
    existing_dates = warehouse.star().calendar
    refresh.extend_calendar(warehouse, read(spark, data_dir, "dispatch_lines"))
    return warehouse.star().calendar.join(existing_dates, "id_tiempo", "left_anti")

"""Order feed queries: request facts, missing lookups and vouchers, and reconciliation with the voucher feed."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs.loading import insert_new_members
from supplymart.jobs.reports import reconcile_feeds
from supplymart.jobs.requests import (
    load_request_files,
    load_requests,
    repair_default_products,
)
from supplymart.operators.merge import detect_changes
from supplymart.plans import requests, vouchers
from supplymart.plans.dispatch_mart import PRODUCT_DIM
from supplymart.queries import sql_terms as sql
from supplymart.queries.dimensions import EXTENDED_PRODUCTS_SQL
from supplymart.queries.inputs import (
    create_empty_warehouse,
    split_history_and_latest_drop,
    read,
    read_stored_star,
    create_warehouse_with_mart,
)
from supplymart.schemas import FEED_ORDER

KEYED_REQUESTS_SQL = "SELECT *, concat(nrocd, '_', codmef, '_', codigosiga) AS nro_solicitud FROM request_lines"

CODED_REQUEST_FACTS_SQL = f"""
SELECT nro_solicitud, coalesce((SELECT min(id_tiempo) FROM dim_tiempo WHERE fecha = created), 0) AS id_tiempo,
       coalesce((SELECT min(id_producto) FROM dim_producto WHERE codigo_siga = codigosiga), 0) AS id_producto,
       coalesce((SELECT min(id_ubicacion) FROM dim_ubicacion WHERE codigo_destino = codmef), 0) AS id_ubicacion,
       0::BIGINT AS id_proveedor, if(refrigerado IN ('SI', 'DARES - REFRIGERADOS'), 2, 1)::BIGINT AS id_almacen,
       coalesce((SELECT min(id_estrategia) FROM dim_estrategia d WHERE d.estrategia = r.estrategia), 0)
           AS id_estrategia,
       coalesce(nropecosa, 'PENDIENTE') AS nro_pecosa, coalesce(units, 0) AS cantidad_despachada,
       (issued - created)::INTEGER AS lead_time_dias, codigosiga
FROM (SELECT *, {sql.parse_day_first_date("fechacreacion")} AS created, {sql.parse_day_first_date("fechapecosa")} AS issued,
             {sql.parse_integer("cantidad", "BIGINT")} AS units FROM ({KEYED_REQUESTS_SQL})) r
WHERE (fechacreacion IS NULL) = (created IS NULL) AND (fechapecosa IS NULL) = (issued IS NULL)
  AND (cantidad IS NULL) = (units IS NULL)
{sql.qualify_latest("nro_solicitud")}
"""

REQUEST_FACTS_SQL = f"SELECT * EXCLUDE (codigosiga) FROM ({CODED_REQUEST_FACTS_SQL})"


def load_request_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed into the request facts: parse, build the business key, look up dimension keys, upsert."""
    table = load_requests(
        create_warehouse_with_mart(spark, data_dir),
        read(spark, data_dir, "request_lines"),
    )
    return table.read().drop("codigo_siga")


def load_request_fact_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage the landed order files, then load them into the request fact table."""
    table = load_request_files(
        create_warehouse_with_mart(spark, data_dir),
        read(spark, data_dir, "landing_files"),
    )
    return table.read().drop("codigo_siga")


CHANGED_REQUEST_FACTS_SQL = sql.changed_by_latest_drop(
    REQUEST_FACTS_SQL, "request_lines", "nro_solicitud"
)


def upsert_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, upsert the latest monthly batch, and return the inserted or updated request facts."""
    warehouse = create_warehouse_with_mart(spark, data_dir)
    feed_splits = split_history_and_latest_drop(spark, data_dir, "request_lines")
    before, after = (
        load_requests(warehouse, split_df).read().drop("codigo_siga")
        for split_df in feed_splits
    )
    return detect_changes(before, after, ["nro_solicitud"])


REPAIRED_FACTS_SQL = f"""
SELECT nro_solicitud, codigosiga AS codigo_siga, p.codigo_siga IS NOT NULL AS repaired, descripcion, cantidad_despachada
FROM ({CODED_REQUEST_FACTS_SQL}) LEFT JOIN ({EXTENDED_PRODUCTS_SQL}) p ON p.codigo_siga = codigosiga AND stored_id IS NULL
WHERE id_producto = 0
"""


def repair_default_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests, insert new products from the voucher feed, and backfill facts with the default product key."""
    warehouse = create_warehouse_with_mart(spark, data_dir)
    load_requests(warehouse, read(spark, data_dir, "request_lines"))
    dimension_source = vouchers.to_dimension_columns(
        read(spark, data_dir, "voucher_lines")
    )
    insert_new_members(
        warehouse.mart(PRODUCT_DIM.name), PRODUCT_DIM, dimension_source, FEED_ORDER
    )
    return repair_default_products(warehouse)


LOOKUP_MISSES_SQL = f"""
SELECT dimension, natural_key, count(*) AS row_count, min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM (SELECT 'ubicacion' AS dimension, codmef AS natural_key, drop_date
      FROM request_lines ANTI JOIN dim_ubicacion ON codigo_destino = codmef
      UNION ALL
      SELECT 'producto', codigosiga, drop_date FROM request_lines ANTI JOIN dim_producto ON codigo_siga = codigosiga
      UNION ALL
      SELECT 'estrategia', estrategia, drop_date FROM request_lines ANTI JOIN dim_estrategia USING (estrategia)
      UNION ALL
      SELECT 'tiempo', fechacreacion, drop_date
      FROM request_lines ANTI JOIN dim_tiempo ON fecha = {sql.parse_day_first_date("fechacreacion")})
GROUP BY ALL
"""


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report natural keys in the order feed that have no dimension match and would resolve to the default member."""
    return requests.find_lookup_misses(
        read(spark, data_dir, "request_lines"), read_stored_star(spark, data_dir)
    )


AWAITING_VOUCHER_SQL = f"""
SELECT nro_solicitud, 'PENDIENTE' AS nro_pecosa, estrategia, situacion,
       count(DISTINCT src_seq) OVER request AS versions, min(drop_date) OVER request AS first_drop,
       (max(drop_date) OVER () - first_drop)::INTEGER AS days_waiting
FROM ({KEYED_REQUESTS_SQL}) WINDOW request AS (PARTITION BY nro_solicitud)
{sql.qualify_latest("nro_solicitud")} AND nropecosa IS NULL
"""


def pending_voucher_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have no voucher yet, with the number of days pending."""
    return requests.find_requests_awaiting_voucher(
        read(spark, data_dir, "request_lines")
    )


FEED_RECONCILIATION_SQL = """
SELECT nro_pecosa, codigo_siga, count(*) FILTER (feed = 'request') AS request_rows,
       count(*) FILTER (feed = 'voucher') AS voucher_rows,
       if(nro_pecosa || codigo_siga IS NULL, 0, request_rows * voucher_rows) AS joined_rows,
       CASE WHEN nro_pecosa || codigo_siga IS NULL THEN 'null_key' WHEN joined_rows > 0 THEN 'both'
            ELSE min(feed) || '_only' END AS status
FROM (SELECT nro_pecosa, codigo_siga, 'voucher' AS feed FROM voucher_lines
      UNION ALL SELECT nropecosa, codigosiga, 'request' FROM request_lines)
GROUP BY nro_pecosa, codigo_siga
"""


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys an inner join of the order and voucher feeds would drop or fan out; save the dropped keys."""
    return reconcile_feeds(
        create_empty_warehouse(spark), *_read_requests_and_vouchers(spark, data_dir)
    )


FILL_RATE_SQL = f"""
SELECT estrategia, count(*) AS solicitudes, count(*) FILTER (served = asked) AS completas,
       count(*) FILTER (served = 0) AS sin_atender, sum(asked)::BIGINT AS unidades_pedidas,
       sum(served)::BIGINT AS unidades_atendidas, sum(served) / sum(asked) AS tasa_atencion
FROM (SELECT r.estrategia, {sql.parse_integer("cantidad")} AS asked,
             least(greatest(coalesce(cantidad_despachada, 0), 0), asked) AS served
      FROM (FROM ({KEYED_REQUESTS_SQL}) {sql.qualify_latest("nro_solicitud")}) r
           LEFT JOIN (FROM voucher_lines {sql.qualify_latest("nro_pecosa, codigo_siga")})
           ON nro_pecosa = nropecosa AND codigo_siga = codigosiga)
WHERE asked > 0 GROUP BY estrategia
"""


def request_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate (share of requested units issued) per programme."""
    return requests.compute_fill_rate(*_read_requests_and_vouchers(spark, data_dir))


def _read_requests_and_vouchers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "request_lines"), read(
        spark, data_dir, "voucher_lines"
    )

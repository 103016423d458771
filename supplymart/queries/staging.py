"""Queries that load the raw feeds into the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs import deploy, source_files, staging
from supplymart.plans.dispatches import standardize
from supplymart.queries import sql_terms as sql
from supplymart.queries.inputs import read_dispatch_feed, create_empty_warehouse, read
from supplymart.schemas import STAGED_DISPATCH, STAR_SCHEMA
from supplymart.session import run_concurrently
from supplymart.sources.csv_files import read_typed_csv
from supplymart.sources.landing import filter_csv_files
from supplymart.sources.scratch import new_folder

_ISO_DATES = ", ".join(
    f"{sql.day(name)}::VARCHAR AS {name}"
    for name in STAGED_DISPATCH
    if name.startswith("fec")
)

STANDARD_DISPATCHES_SQL = f"""
SELECT * REPLACE (
    {_ISO_DATES},
    CASE WHEN lower(anulados) IN ('si', 'sí', 'true') THEN true
         WHEN lower(anulados) IN ('no', 'false') THEN false END AS anulados,
    coalesce(estrategias, 'NO ESPECIFICADO') AS estrategias,
    coalesce(responsable, 'NO ESPECIFICADO') AS responsable,
    coalesce(referencia_cd, 'NO ESPECIFICADO') AS referencia_cd,
    coalesce(anio_cd, '0') AS anio_cd, coalesce(n_cd, '0') AS n_cd, coalesce(n_cargo_pecosa, '0') AS n_cargo_pecosa)
FROM (SELECT src_seq, drop_date, {", ".join(f"{sql.clean_text(name)} AS {name}" for name in STAGED_DISPATCH)}
      FROM dispatch_lines)
WHERE coalesce({", ".join(STAGED_DISPATCH)}) IS NOT NULL
"""


def standardize_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw feed as the standard 30-field CSV dataset, and return the exported rows."""
    export_dir = staging.export_standard_dispatches(
        read(spark, data_dir, "dispatch_lines"), new_folder(spark, "exports")
    )
    return read_typed_csv(spark, export_dir, staging.STANDARD_CSV_SCHEMA)


STAGED_DISPATCHES_SQL = f"""
SELECT * EXCLUDE (q, p, t) REPLACE (q AS cantidades, p AS precio_unitario, t AS total)
FROM (SELECT *, {sql.parse_integer("cantidades")} AS q, {sql.number("precio_unitario", "DECIMAL(14,6)")} AS p,
             {sql.number("total", "DECIMAL(16,2)")} AS t
      FROM ({STANDARD_DISPATCHES_SQL}))
WHERE (cantidades IS NULL) = (q IS NULL) AND (precio_unitario IS NULL) = (p IS NULL) AND (total IS NULL) = (t IS NULL)
  AND coalesce(length(COLUMNS('^(codigo_.*|anio_.*|mes_pecosa)$')), 0) <= 50
  AND coalesce(length(COLUMNS('^(n_.*|lotes)$')), 0) <= 100
  AND coalesce(length(COLUMNS('^(disa|punto|estrategias|responsable|referencia_cd|nombre|producto)')), 0) <= 255
"""


def stage_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the standard CSV dataset into the typed staging table, rejecting rows that fail type or length checks."""
    warehouse = create_empty_warehouse(spark)
    export_dir = staging.export_standard_dispatches(
        read(spark, data_dir, "dispatch_lines"), f"{warehouse.root}/exports"
    )
    return staging.stage_standard_csv(warehouse, export_dir).read()


REJECTED_DISPATCHES_SQL = f"""
SELECT src_seq, drop_date FROM ({STANDARD_DISPATCHES_SQL}) ANTI JOIN ({STAGED_DISPATCHES_SQL}) USING (src_seq)
"""


def quarantine_refused_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw feed, and return each quarantined row with its rejection reason and contents."""
    warehouse = create_empty_warehouse(spark)
    staging.stage_dispatches(
        warehouse, standardize(read_dispatch_feed(spark, data_dir))
    )
    return warehouse.quarantine(staging.DISPATCHES).read()


def stage_dispatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed dispatch files into the staging table, regardless of encoding and column order."""
    table = staging.stage_dispatch_files(
        create_empty_warehouse(spark), read(spark, data_dir, "landing_files")
    )
    return table.read().drop("file_name", "landed_at")


STAGED_REGISTRY_SQL = f"""
SELECT * FROM (
    SELECT src_seq, {sql.clean_text("COLUMNS(* EXCLUDE (src_seq))")}
    FROM (SELECT src_seq, cod_ue, departamento, provincia, distrito, norte AS latitud, este AS longitud
          FROM facility_registry))
WHERE coalesce(cod_ue, departamento, provincia, distrito, latitud, longitud) IS NOT NULL
  AND coalesce(length(COLUMNS('cod_ue|latitud|longitud')), 0) <= 50
  AND coalesce(length(COLUMNS('departamento|provincia|distrito')), 0) <= 100
"""


def stage_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned facility registry as CSV and load it into its staging table."""
    warehouse = create_empty_warehouse(spark)
    export_dir = staging.export_clean_registry(
        read(spark, data_dir, "facility_registry"), f"{warehouse.root}/exports"
    )
    return staging.stage_registry_csv(warehouse, export_dir).read()


def stage_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source system's native 30-field UTF-8 files into the staging table, preserving the raw text."""
    table = source_files.stage_source_files(
        create_empty_warehouse(spark),
        filter_csv_files(read(spark, data_dir, "landing_files")),
    )
    return (
        table.read()
        .drop("file_name", "landed_at")
        .withColumnRenamed("record_no", "source_record_no")
    )


def stage_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed registry files into the registry's staging table."""
    table = staging.stage_registry_files(
        create_empty_warehouse(spark), read(spark, data_dir, "landing_files")
    )
    return table.read().drop("file_name", "landed_at")


REDEPLOYED_TABLES_SQL = f"""
SELECT 'staging' AS namespace, 'stg_despachos' AS table_name, 30 AS column_count, count(*) AS rows_before,
       0::BIGINT AS rows_after FROM ({STAGED_DISPATCHES_SQL})
UNION ALL SELECT 'staging', 'stg_registro', 6, count(*), 0 FROM ({STAGED_REGISTRY_SQL})
UNION ALL SELECT 'datamart', 'dim_tiempo', 7, count(*), count(*) FROM dim_tiempo
UNION ALL SELECT 'datamart', 'dim_ubicacion', 9, count(*), count(*) FROM dim_ubicacion
UNION ALL SELECT 'datamart', 'dim_producto', 4, count(*), count(*) FROM dim_producto
UNION ALL SELECT 'datamart', 'dim_estrategia', 3, count(*), count(*) FROM dim_estrategia
UNION ALL SELECT 'datamart', 'fact_distribucion', 23, count(*), count(*) FROM fact_distribucion
"""


def deploy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy, populate and redeploy a warehouse to show that redeployment resets staging and preserves the mart."""
    warehouse = create_empty_warehouse(spark)
    deploy.deploy(warehouse)

    def populate_table(name: str) -> None:
        if name == staging.DISPATCHES:
            staging.stage_dispatches(
                warehouse, standardize(read_dispatch_feed(spark, data_dir))
            )
        elif name == staging.REGISTRY:
            staging.stage_registry(
                warehouse, read(spark, data_dir, "facility_registry")
            )
        else:
            warehouse.mart(name).append(read(spark, data_dir, name))

    run_concurrently(
        spark, populate_table, [staging.DISPATCHES, staging.REGISTRY, *STAR_SCHEMA]
    )
    before = (
        deploy.describe(warehouse)
        .withColumnRenamed("row_count", "rows_before")
        .drop("column_count")
    )
    deploy.deploy(warehouse)
    after = deploy.describe(warehouse).withColumnRenamed("row_count", "rows_after")
    return after.join(before, ["namespace", "table_name"]).select(
        "namespace", "table_name", "column_count", "rows_before", "rows_after"
    )

"""Transformations for the voucher feed and its star schema of six dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.functions.dates import days_between, padded_month_name
from supplymart.functions.labels import storage_condition
from supplymart.operators.joins import HotKeys, skew_aware_join, lookup
from supplymart.operators.merge import Dimension
from supplymart.operators.versions import latest_per_key
from supplymart.plans.dispatch_mart import PRODUCT_DIM
from supplymart.plans.measures import sum_or_zero

LINE_KEY = ("nro_pecosa", "codigo_siga")
FACT_KEY = ("nro_pecosa", "id_producto")

_LOCATION_COLUMNS = (
    "cod_ue",
    "departamento",
    "provincia",
    "distrito",
    "categoria_establecimiento",
    "coordenada_norte",
    "coordenada_este",
)
DATE_DIM = Dimension(
    "dim_tiempo",
    {"id_tiempo": "bigint", "fecha": "date", "anio": "int", "mes": "string"},
    ("fecha",),
)
PLACES = Dimension(
    "dim_ubicacion",
    {"id_ubicacion": "bigint"} | dict.fromkeys(_LOCATION_COLUMNS, "string"),
    ("cod_ue",),
)
SUPPLIER_DIM = Dimension(
    "dim_proveedor",
    {
        "id_proveedor": "bigint",
        "ruc_proveedor": "string",
        "razon_social": "string",
        "first_drop": "date",
    },
    ("ruc_proveedor",),
    cohort=("first_drop",),
)
STORAGE_DIM = Dimension(
    "dim_almacen",
    {"id_almacen": "bigint", "condicion_frio": "string"},
    ("condicion_frio",),
)
BUDGET_LINE_DIM = Dimension("dim_estrategia", schemas.STRATEGY, ("estrategia", "meta"))
DIMENSIONS = (DATE_DIM, PRODUCT_DIM, PLACES, SUPPLIER_DIM, STORAGE_DIM, BUDGET_LINE_DIM)


def to_dimension_columns(vouchers: DataFrame) -> DataFrame:
    """Add the derived columns that the dimensions need to the voucher rows."""
    return vouchers.withColumns(
        {
            "fecha": F.col("fecha_pecosa"),
            "anio": F.col("anio_pecosa"),
            "mes": padded_month_name(F.col("fecha_pecosa")),
            "descripcion": F.col("descripcion_producto"),
            "razon_social": F.col("nombre_proveedor"),
            "first_drop": F.col("drop_date"),
            "condicion_frio": storage_condition(F.col("es_refrigerado")),
        }
    )


def get_latest_lines(vouchers: DataFrame, *columns: str) -> DataFrame:
    """Return quantity, lead time and the given columns from the latest loadable row per voucher and product."""
    lead_time = days_between("fecha_creacion_registro", "fecha_pecosa").alias(
        "lead_time_dias"
    )
    loadable = to_dimension_columns(vouchers).filter(_is_loadable())
    selected = loadable.select(
        *LINE_KEY, *schemas.FEED_ORDER, *columns, "cantidad_despachada", lead_time
    )
    return latest_per_key(selected, LINE_KEY, schemas.FEED_ORDER)


def build_voucher_facts(
    vouchers: DataFrame, dimension_tables: dict[str, DataFrame]
) -> DataFrame:
    """Build facts, with their feed positions, from the latest lines. `dimension_tables` is keyed by dimension name.

    A natural key with a null component matches no dimension row.
    """
    natural_keys = [
        key for dimension in DIMENSIONS for key in dimension.keys if key not in LINE_KEY
    ]
    facts = get_latest_lines(vouchers, *natural_keys)
    hot_keys = HotKeys(
        to_dimension_columns(vouchers), *(dimension.keys for dimension in DIMENSIONS)
    )
    for dimension in DIMENSIONS:
        join_keys = {key: key for key in dimension.keys}
        facts = lookup(
            facts,
            dimension_tables[dimension.name],
            join_keys,
            dimension.id_column,
            hot_keys=hot_keys,
        )
    return facts.select(*schemas.VOUCHER_FACT, *schemas.FEED_POSITION)


def latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest version of each fact by feed position, so old drops can be safely replayed at any time."""
    return latest_per_key(facts, FACT_KEY, schemas.FEED_ORDER)


def denormalize_facts(
    facts: DataFrame, dimension_tables: dict[str, DataFrame]
) -> DataFrame:
    """Replace the surrogate keys in stored facts with the dimensions' natural keys."""
    hot_keys = HotKeys(facts, *(dimension.id_column for dimension in DIMENSIONS))
    for dimension in DIMENSIONS:
        key_lookup = dimension_tables[dimension.name].select(
            dimension.id_column, *dimension.keys
        )
        facts = skew_aware_join(
            facts, key_lookup, dimension.id_column, "left", hot_keys=hot_keys
        )
    return facts.withColumnRenamed("fecha", "fecha_pecosa").select(
        *LINE_KEY,
        "fecha_pecosa",
        "cod_ue",
        "ruc_proveedor",
        "condicion_frio",
        "estrategia",
        "meta",
        "cantidad_despachada",
        "lead_time_dias",
    )


def build_load_ledger(vouchers: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Compute load metrics for each drop of `vouchers`, as if the drops were upserted in order into `stored_lines`.

    The metrics match a drop-by-drop load but are computed in one pass: stored facts are treated as a drop with a
    null date, and each version of a key is compared with its previous version. A version older than the stored
    fact does not overwrite it.
    """
    units = F.coalesce("cantidad_despachada", F.lit(0)).cast("bigint")
    stored = stored_lines.select(
        *LINE_KEY, units.alias("units"), F.col("drop_date").alias("stored_from")
    )
    version_window = Window.partitionBy(*LINE_KEY).orderBy("drop_date")
    is_stale = F.col("drop_date") < F.first("stored_from").over(version_window)
    versions = (
        vouchers.groupBy(
            *(F.when(_is_loadable(), F.col(key)).alias(key) for key in LINE_KEY),
            "drop_date",
        )
        .agg(F.count("*").alias("rows"), F.max_by(units, "src_seq").alias("units"))
        .unionByName(stored, allowMissingColumns=True)
        .withColumn(
            "units",
            F.when(is_stale, F.first("units").over(version_window)).otherwise(
                F.col("units")
            ),
        )
        .withColumn("replaced", F.lag("units").over(version_window))
    )
    is_loaded = F.col("nro_pecosa").isNotNull()
    previous_units = F.col("replaced")
    running_window = Window.orderBy("drop_date")
    return (
        versions.groupBy("drop_date")
        .agg(
            F.sum("rows").alias("rows_read"),
            sum_or_zero(F.when(~is_loaded, F.col("rows"))).alias("rows_skipped"),
            F.count_if(is_loaded & previous_units.isNull()).alias("facts_inserted"),
            F.count_if(is_loaded & previous_units.isNotNull()).alias("facts_updated"),
            sum_or_zero(
                F.when(is_loaded, F.col("units") - F.coalesce(previous_units, F.lit(0)))
            ).alias("gain"),
        )
        .withColumns(
            {
                "facts_total": F.sum("facts_inserted").over(running_window),
                "units_total": F.sum("gain").over(running_window),
            }
        )
        .filter(F.col("drop_date").isNotNull())
        .drop("gain")
    )


def compute_supplier_lead_times(vouchers: DataFrame) -> DataFrame:
    """Compute volume and average days from order creation to voucher, per supplier and storage condition."""
    group_columns = ("ruc_proveedor", "condicion_frio")
    return (
        get_latest_lines(vouchers, *group_columns)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("despachos"),
            sum_or_zero("cantidad_despachada").alias("unidades"),
            F.avg("lead_time_dias").alias("lead_time_promedio"),
            F.count_if(F.col("lead_time_dias") < 0).alias("negativos"),
        )
    )


def _is_loadable() -> Column:
    return (
        F.col("nro_pecosa").isNotNull() & F.col("fecha_creacion_registro").isNotNull()
    )

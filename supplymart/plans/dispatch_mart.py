"""Transform staged dispatch lines into dimension and fact rows for the dispatch star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.functions.dates import date_key, days_between
from supplymart.functions.labels import voucher_or_pending
from supplymart.operators.constraints import Constraints
from supplymart.operators.joins import HotKeys, skew_aware_join, lookup
from supplymart.operators.keys import with_new_ids
from supplymart.operators.merge import Dimension, filter_to_key_range, anti_join
from supplymart.operators.validation import validate_rows
from supplymart.operators.versions import latest_per_key
from supplymart.plans.calendar import DATE_ROLES, PENDING_DATE_KEY, OPEN_ENDED_ROLES
from supplymart.plans.dispatches import drop_missing_voucher
from supplymart.sources.star import StarSchema

UNKNOWN_MEMBER = 0
FACT_KEY = ("nro_pecosa", "codigo_siga", "nro_lote")

_RISK_INPUT_COLUMNS = ("cantidad_despachada", "monto_total", "id_ubicacion")
# Columns that an upsert reads from the existing facts.
COMPARISON_COLUMNS = (
    "id_hecho",
    "riesgo_sal",
    "nro_pecosa",
    "id_producto",
    "nro_lote",
    "id_estrategia",
    *_RISK_INPUT_COLUMNS,
)

PRODUCT_DIM = Dimension("dim_producto", schemas.PRODUCT, ("codigo_siga",))
LOCATION_DIM = Dimension("dim_ubicacion", schemas.LOCATION, ("codigo_destino",))
# The dispatch feed has no budget line, so any dimension row with the programme's name is a valid match.
PROGRAMME_DIM = Dimension("dim_estrategia", schemas.STRATEGY, ("estrategia",))

# Maps each fact column that is copied unchanged to its staging column.
PASSTHROUGH_COLUMNS = {
    "nro_cd": "n_cd",
    "nro_cargo_pecosa": "n_cargo_pecosa",
    "nro_lote": "lotes",
    "responsable_coordinacion": "responsable",
    "nombre_recepcionista_sistema": "nombre_del_recepcionista",
    "cantidad_despachada": "cantidades",
    "precio_unitario": "precio_unitario",
    "monto_total": "total",
}

_FOREIGN_KEYS = {
    **{
        dimension.id_column: (dimension.name, dimension.id_column)
        for dimension in (PRODUCT_DIM, LOCATION_DIM, PROGRAMME_DIM)
    },
    **{
        f"id_fecha_{role}": ("dim_tiempo", "id_tiempo")
        for role in DATE_ROLES
        if role not in OPEN_ENDED_ROLES
    },
}
CONSTRAINTS = {
    name: Constraints(
        primary_key=schemas.primary_key(schema),
        foreign_keys=_FOREIGN_KEYS if name == "fact_distribucion" else {},
        not_null=list(schema)[1:] if name == "dim_tiempo" else (),
        max_length=schemas.get_varchar_limits(schema),
    )
    for name, schema in schemas.STAR_SCHEMA.items()
}


def to_dimension_columns(lines_df: DataFrame) -> DataFrame:
    """Rename dispatch line columns to match the dimension tables."""
    return lines_df.withColumnsRenamed(
        {"producto": "descripcion", "estrategias": "estrategia"}
    )


def validate_for_facts(staged_df: DataFrame) -> DataFrame:
    """Run `validate_rows` to flag staged rows whose price or total overflows the fact table's narrower types."""
    price = F.col("precio_unitario").try_cast(schemas.DISPATCH_FACT["precio_unitario"])
    total = F.col("total").try_cast(schemas.DISPATCH_FACT["monto_total"])
    return validate_rows(staged_df, {"precio_unitario": price, "total": total})


def build_all_facts(lines_df: DataFrame, star: StarSchema) -> DataFrame:
    """Build a fact for each line that passed `validate_for_facts`, with its source position but no id or risk score."""
    return _with_dimension_ids(_to_fact_columns(lines_df), star)


def build_latest_facts(
    lines_df: DataFrame, star: StarSchema, order_by: Sequence[str]
) -> DataFrame:
    """Build facts like `build_all_facts`, keeping only the latest version of each line that has a voucher.

    Every product code must exist in the dimension. A null code is replaced with the unknown member's code so that the
    line's key matches that of its stored fact.
    """
    unknown_code = (
        star.products.filter(F.col("id_producto") == UNKNOWN_MEMBER)
        .select(F.min("codigo_siga"))
        .scalar()
    )
    facts_df = build_all_facts(drop_missing_voucher(lines_df), star).withColumn(
        "codigo_siga", F.coalesce("codigo_siga", unknown_code)
    )
    return latest_per_key(facts_df, FACT_KEY, order_by)


def with_fact_key(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the product code, the only FACT_KEY column that is not stored in the fact table."""
    return skew_aware_join(
        facts_df,
        products_df.select("id_producto", "codigo_siga"),
        "id_producto",
        "left",
    )


def build_fact_updates(
    batch_df: DataFrame, existing_df: DataFrame, star: StarSchema
) -> DataFrame:
    """Return one update per existing fact that matches the batch, with that fact's id, risk score and storage location.

    `batch_df` comes from `build_latest_facts`, and `existing_df` has the COMPARISON_COLUMNS. `changed` flags updates
    that modify an input of the risk score; programmes are compared by name rather than by id.
    """
    programmes_df = star.strategies.select("id_estrategia", "estrategia")
    risk_inputs = F.struct(*_RISK_INPUT_COLUMNS, "estrategia")
    target_df = with_fact_key(
        filter_to_key_range(existing_df, batch_df, "nro_pecosa"), star.products
    ).join(programmes_df, "id_estrategia", "left")
    target_df = target_df.withColumn("_before", risk_inputs).drop(
        "id_producto", "id_estrategia", "estrategia", *_RISK_INPUT_COLUMNS
    )
    matched_df = skew_aware_join(target_df, batch_df, FACT_KEY, nulls_match=True).join(
        programmes_df, "id_estrategia", "left"
    )
    return matched_df.withColumn("changed", risk_inputs != F.col("_before")).drop(
        "_before", "estrategia"
    )


def build_fact_inserts(
    batch_df: DataFrame, updates_df: DataFrame, max_id: Column
) -> DataFrame:
    """Return the rows from `build_latest_facts` that matched no existing fact, with new surrogate keys."""
    return with_new_ids(
        anti_join(batch_df, updates_df, FACT_KEY, hot_keys=()),
        "id_hecho",
        FACT_KEY,
        max_id,
    )


def cluster_by_issue_date(facts_df: DataFrame) -> DataFrame:
    """Cluster facts by issue date before writing, so each file covers few days and corrections touch few files."""
    return facts_df.hint("rebalance", "id_fecha_emision_pecosa").sortWithinPartitions(
        "id_fecha_emision_pecosa"
    )


def denormalize_facts(star: StarSchema, *columns: str) -> DataFrame:
    """Return the given fact and dimension columns for every fact, with nulls where a dimension has no match."""
    dimensions = {
        "id_ubicacion": star.locations,
        "id_producto": star.products,
        "id_estrategia": star.strategies,
    }
    facts_df = star.facts.select(
        *dimensions, *(name for name in columns if name in star.facts.columns)
    )
    hot_keys = HotKeys(facts_df, *dimensions)
    for join_key, dim_df in dimensions.items():
        attributes_df = dim_df.select(
            join_key, *(name for name in columns if name in dim_df.columns)
        )
        facts_df = skew_aware_join(
            facts_df, attributes_df, join_key, "left", hot_keys=hot_keys
        )
    return facts_df.select(*columns)


def _to_fact_columns(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumns(
        {date_col: F.col(date_col).cast("date") for date_col in DATE_ROLES.values()}
    ).select(
        *schemas.get_position_columns(lines_df.columns),
        "codigo_siga",
        "codigo_destino",
        "estrategias",
        *(
            date_key(
                F.col(date_col), PENDING_DATE_KEY if role in OPEN_ENDED_ROLES else None
            ).alias(f"id_fecha_{role}")
            for role, date_col in DATE_ROLES.items()
        ),
        voucher_or_pending(F.col("n_pecosa")).alias("nro_pecosa"),
        *(
            F.col(source_col).alias(name)
            for name, source_col in PASSTHROUGH_COLUMNS.items()
        ),
        F.coalesce("anulados", F.lit(False)).alias("anulado"),
        days_between("fec_emision_pecosa", "fec_vencimiento").alias(
            "dias_vida_util_lote_emision"
        ),
    )


def _with_dimension_ids(facts_df: DataFrame, star: StarSchema) -> DataFrame:
    dimensions = {
        "codigo_destino": LOCATION_DIM,
        "codigo_siga": PRODUCT_DIM,
        "estrategias": PROGRAMME_DIM,
    }
    hot_keys = HotKeys(facts_df, *dimensions)
    for source_col, dimension in dimensions.items():
        join_keys = {source_col: dimension.keys[0]}
        facts_df = lookup(
            facts_df,
            star.read(dimension.name),
            join_keys,
            dimension.id_column,
            UNKNOWN_MEMBER,
            hot_keys,
        )
    return facts_df.drop("codigo_destino", "estrategias")

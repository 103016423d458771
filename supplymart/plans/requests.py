"""Build facts from the order feed and reconcile it with the voucher feed. Text is compared as is, without trimming."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.dates import days_between, parse_date
from supplymart.functions.labels import map_values, voucher_or_pending
from supplymart.functions.numbers import parse_integer
from supplymart.functions.text import business_key
from supplymart.operators.cleaning import clean_columns, drop_empty_rows
from supplymart.operators.columns import conform_to_schema
from supplymart.operators.joins import HotKeys, skew_aware_join, lookup
from supplymart.operators.validation import validate_rows
from supplymart.operators.versions import latest_per_key
from supplymart.plans.dispatch_mart import UNKNOWN_MEMBER
from supplymart.plans.landing import extract_records_by_header
from supplymart.plans.vouchers import LINE_KEY
from supplymart.schemas import FEED_ORDER, REQUEST, REQUEST_FACT
from supplymart.sources.star import StarSchema

# Warehouse id for each value of `refrigerado`.
DRY_STORE, COLD_STORE = 1, 2
STORAGE_TYPE_MAPPING = {
    "SI": COLD_STORE,
    "DARES - REFRIGERADOS": COLD_STORE,
    "NO": DRY_STORE,
}

# Maps order feed columns to the voucher line key columns.
VOUCHER_KEY_NAMES = {"nropecosa": "nro_pecosa", "codigosiga": "codigo_siga"}


def from_files(parsed: DataFrame) -> DataFrame:
    """Extract cleaned order lines from parsed landing files, ignoring files with other layouts."""
    lines = extract_records_by_header(parsed, {name: name for name in REQUEST}, "nrocd")
    return clean_columns(drop_empty_rows(lines, REQUEST), REQUEST)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse request dates and quantity, flagging rows with unparseable values using `validate_rows`."""
    dates = {
        name: _parse_request_date(F.col(name))
        for name in ("fechacreacion", "fechapecosa")
    }
    return validate_rows(
        requests, {**dates, "cantidad": parse_integer(F.col("cantidad"), "bigint")}
    )


def get_latest_requests(
    requests: DataFrame, *columns: str, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the given columns of the latest row per `nro_solicitud`, a key of order, destination and product."""
    return latest_per_key(
        _select_with_request_key(requests, *order, *columns), ["nro_solicitud"], order
    )


def build_request_facts(
    valid_requests: DataFrame, star: StarSchema, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Build one fact per request from rows that passed `validate_requests`. Unmatched keys map to unknown member 0."""
    latest_requests = get_latest_requests(
        valid_requests,
        "codmef",
        "codigosiga",
        "estrategia",
        "fechacreacion",
        "fechapecosa",
        "nropecosa",
        "cantidad",
        "refrigerado",
        order=order,
    )
    lookups = _get_dimension_lookups(star)
    hot_keys = HotKeys(valid_requests, *lookups)
    for source, (dimension, natural_key, surrogate_key) in lookups.items():
        latest_requests = lookup(
            latest_requests,
            dimension,
            {source: natural_key},
            surrogate_key,
            UNKNOWN_MEMBER,
            hot_keys,
        )
    facts = latest_requests.withColumns(
        {
            "id_proveedor": F.lit(UNKNOWN_MEMBER),
            "id_almacen": map_values(
                F.col("refrigerado"), STORAGE_TYPE_MAPPING, default=DRY_STORE
            ),
            "nro_pecosa": voucher_or_pending(F.col("nropecosa")),
            "cantidad_despachada": F.coalesce("cantidad", F.lit(0)),
            "lead_time_dias": days_between("fechacreacion", "fechapecosa"),
            "codigo_siga": F.col("codigosiga"),
        }
    )
    return conform_to_schema(facts, REQUEST_FACT)


def filter_unknown_product(facts: DataFrame) -> DataFrame:
    """Return the request facts that reference the unknown product."""
    return facts.filter(F.col("id_producto") == UNKNOWN_MEMBER)


def with_repaired_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return all facts, retrying the lookup for unknown products. `repaired` flags the newly matched facts."""
    unmatched = filter_unknown_product(facts).drop("id_producto")
    retried = lookup(
        unmatched,
        products,
        {"codigo_siga": "codigo_siga"},
        "id_producto",
        UNKNOWN_MEMBER,
    )
    is_known = F.col("id_producto") != UNKNOWN_MEMBER
    already_matched = facts.filter(is_known).withColumn("repaired", F.lit(False))
    return already_matched.unionByName(retried.withColumn("repaired", is_known))


def build_repair_report(facts: DataFrame, products: DataFrame) -> DataFrame:
    """List facts with an unknown product, whether each can now be repaired, and the product it would resolve to."""
    description = F.when(F.col("repaired"), F.col("descripcion")).alias("descripcion")
    return (
        with_repaired_products(filter_unknown_product(facts), products)
        .join(products.select("id_producto", "descripcion"), "id_producto", "left")
        .select(
            "nro_solicitud",
            "codigo_siga",
            "repaired",
            description,
            "cantidad_despachada",
        )
    )


def find_lookup_misses(requests: DataFrame, star: StarSchema) -> DataFrame:
    """Find raw values that would map to unknown member 0, per dimension, with row counts and first and last drops."""
    misses = []
    for source, (dimension, natural_key, surrogate_key) in _get_dimension_lookups(
        star
    ).items():
        key_stats = requests.groupBy(F.col(source).alias("natural_key")).agg(
            F.count("*").alias("row_count"),
            F.min("drop_date").alias("first_drop"),
            F.max("drop_date").alias("last_drop"),
        )
        join_key = (
            _parse_request_date(F.col("natural_key"))
            if natural_key == "fecha"
            else F.col("natural_key")
        )
        unmatched = key_stats.join(
            dimension.select(natural_key).distinct(),
            join_key == F.col(natural_key),
            "left_anti",
        )
        misses.append(
            unmatched.select(
                F.lit(surrogate_key.removeprefix("id_")).alias("dimension"), "*"
            )
        )
    return functools.reduce(DataFrame.union, misses)


def find_requests_awaiting_voucher(requests: DataFrame) -> DataFrame:
    """Find requests whose latest row has no voucher, with the days from their first drop to the feed's latest drop."""
    latest_requests = latest_per_key(
        _select_with_request_key(
            requests, *FEED_ORDER, "nropecosa", "estrategia", "situacion"
        ).distinct(),
        ["nro_solicitud"],
        FEED_ORDER,
        versions=F.count("*"),
        first_drop=F.min("drop_date"),
    )
    return latest_requests.filter(F.col("nropecosa").isNull()).select(
        "nro_solicitud",
        voucher_or_pending(F.col("nropecosa")).alias("nro_pecosa"),
        "estrategia",
        "situacion",
        "versions",
        "first_drop",
        days_between("first_drop", requests.select(F.max("drop_date")).scalar()).alias(
            "days_waiting"
        ),
    )


def reconcile(requests: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Count each voucher line's rows in both feeds and derive the inner join cardinality without running the join."""
    request_keys = requests.withColumnsRenamed(VOUCHER_KEY_NAMES).select(
        *LINE_KEY, F.lit(True).alias("is_request")
    )
    voucher_keys = vouchers.select(*LINE_KEY, F.lit(False).alias("is_request"))
    request_rows = F.col("request_rows")
    voucher_rows = F.col("voucher_rows")
    status = (
        F.when(F.col("nro_pecosa").isNull() | F.col("codigo_siga").isNull(), "null_key")
        .when(voucher_rows == 0, "request_only")
        .when(request_rows == 0, "voucher_only")
        .otherwise("both")
    )
    joined_rows = F.when(status == "both", request_rows * voucher_rows).otherwise(0)
    return (
        request_keys.union(voucher_keys)
        .groupBy(*LINE_KEY)
        .agg(
            F.count_if("is_request").alias("request_rows"),
            F.count_if(~F.col("is_request")).alias("voucher_rows"),
        )
        .withColumns({"joined_rows": joined_rows, "status": status})
    )


def compute_fill_rate(requests: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Compute the fill rate per programme, capping each request's issued quantity at the quantity requested."""
    requested_qty = F.col("asked")
    fulfilled_qty = F.col("served")
    latest_requests = (
        get_latest_requests(requests, "estrategia", "cantidad", *VOUCHER_KEY_NAMES)
        .withColumnsRenamed(VOUCHER_KEY_NAMES)
        .select(
            "src_seq",
            "estrategia",
            *LINE_KEY,
            parse_integer(F.col("cantidad")).alias("asked")
        )
        .filter(requested_qty > 0)
    )
    latest_vouchers = latest_per_key(
        vouchers.select(*LINE_KEY, *FEED_ORDER, "cantidad_despachada"),
        LINE_KEY,
        FEED_ORDER,
    )
    return (
        skew_aware_join(
            latest_requests, latest_vouchers.drop(*FEED_ORDER), LINE_KEY, "left"
        )
        .withColumn(
            "served",
            F.least(F.greatest("cantidad_despachada", F.lit(0)), requested_qty),
        )
        .groupBy("estrategia")
        .agg(
            F.count("*").alias("solicitudes"),
            F.count_if(fulfilled_qty == requested_qty).alias("completas"),
            F.count_if(fulfilled_qty == 0).alias("sin_atender"),
            F.sum(requested_qty).alias("unidades_pedidas"),
            F.sum(fulfilled_qty).alias("unidades_atendidas"),
            (F.sum(fulfilled_qty) / F.sum(requested_qty)).alias("tasa_atencion"),
        )
    )


def _parse_request_date(text: Column) -> Column:
    return parse_date(text, accept_iso=False)


def _select_with_request_key(requests: DataFrame, *columns: str) -> DataFrame:
    key = business_key(F.col("nrocd"), F.col("codmef"), F.col("codigosiga"))
    return requests.select(key.alias("nro_solicitud"), *columns)


def _get_dimension_lookups(star: StarSchema) -> dict[str, tuple[DataFrame, str, str]]:
    """Map each lookup column in the feed to its dimension, natural key and surrogate key."""
    return {
        "codmef": (star.locations, "codigo_destino", "id_ubicacion"),
        "codigosiga": (star.products, "codigo_siga", "id_producto"),
        "estrategia": (star.strategies, "estrategia", "id_estrategia"),
        "fechacreacion": (star.calendar, "fecha", "id_tiempo"),
    }

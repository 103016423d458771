"""Data quality checks for dispatch feed issues that a load would otherwise mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.dates import days_between, parse_date
from supplymart.functions.names import normalize_name
from supplymart.functions.text import clean
from supplymart.operators.cleaning import clean_columns
from supplymart.operators.columns import isolate_codegen, stack_cases
from supplymart.operators.components import find_connected_components
from supplymart.operators.joins import skew_aware_join
from supplymart.operators.versions import with_previous_row
from supplymart.plans.dispatches import LINE_KEY, standardize, drop_missing_voucher
from supplymart.schemas import EXIT_DATE, FEED_ORDER, STANDARD_DISPATCH
from supplymart.sources.scratch import materialize

CODED_ENTITIES = {
    "destino": ("codigo_destino", "punto_destino"),
    "producto": ("codigo_siga", "producto"),
}
TRACKED_FIELDS = (
    "codigo_destino",
    "cantidades",
    "precio_unitario",
    "total",
    EXIT_DATE,
    "fec_de_conciliacion",
    "anulados",
)
# A rule is violated when its second date is earlier than its first.
DATE_ORDER_RULES = {
    "order_before_creation": ("fec_creacion_cd", "fec_pedido"),
    "issue_before_order": ("fec_pedido", "fec_emision_pecosa"),
    "receipt_before_issue": ("fec_emision_pecosa", "fecha_cargo_pecosa"),
    "exit_before_issue": ("fec_emision_pecosa", EXIT_DATE),
    "reconciliation_before_issue": ("fec_emision_pecosa", "fec_de_conciliacion"),
    "expiry_before_issue": ("fec_emision_pecosa", "fec_vencimiento"),
}


def find_code_name_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return all name variants of codes that have more than one name. `is_first` marks the one the dimension keeps."""
    entities = {
        entity: {"codigo": clean(code_col), "nombre": clean(name_col)}
        for entity, (code_col, name_col) in CODED_ENTITIES.items()
    }
    variants_df = materialize(
        raw_df.select(stack_cases("entidad", entities), *FEED_ORDER)
        .dropna(subset=["codigo", "nombre"])
        .groupBy("entidad", "codigo", "nombre")
        .agg(
            F.count("*").alias("lineas"), F.min(F.struct(*FEED_ORDER)).alias("arrival")
        ),
        "spellings",
    )
    conflicts_df = (
        variants_df.groupBy("entidad", "codigo")
        .agg(F.count("*").alias("nombres"), F.min("arrival").alias("first_arrival"))
        .filter(F.col("nombres") > 1)
    )
    is_first = F.col("arrival") == F.col("first_arrival")
    return skew_aware_join(variants_df, conflicts_df, ["entidad", "codigo"]).select(
        "entidad", "codigo", "nombre", "lineas", "nombres", is_first.alias("is_first")
    )


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return line keys that occur more than once. `versions` is 1 for exact duplicates and higher for conflicts."""
    # Shuffle a 128-bit hash instead of all 30 columns. Concatenation is safe: no value is '' or contains a line break.
    hash_input = F.array_join(
        F.array(*(F.col(name).cast("string") for name in STANDARD_DISPATCH)), "\n", ""
    )
    return (
        drop_missing_voucher(standardize(raw_df))
        .withColumn("content", isolate_codegen(F.md5(hash_input)))
        .groupBy(*LINE_KEY, "drop_date", "content")
        .agg(F.count("*").alias("copies"), F.max("src_seq").alias("src_seq"))
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_distinct("content").alias("versions"),
            F.count_distinct("drop_date").alias("drops"),
            (F.count("*") > F.count_distinct("drop_date")).alias("conflict_in_drop"),
            F.max_by("src_seq", F.struct(*FEED_ORDER)).alias("winning_seq"),
        )
        .filter(F.col("row_count") > 1)
    )


def build_correction_log(raw_df: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed between consecutive line versions, with the old and new values."""
    lines_df = drop_missing_voucher(standardize(raw_df)).select(
        *LINE_KEY,
        *FEED_ORDER,
        *(F.col(name).cast("string").alias(name) for name in TRACKED_FIELDS)
    )
    previous = F.col("previous")
    value_pairs = {
        name: {"old_value": previous[name], "new_value": F.col(name)}
        for name in TRACKED_FIELDS
    }
    return (
        with_previous_row(lines_df, LINE_KEY, FEED_ORDER)
        .filter(previous.isNotNull())
        .select(
            *FEED_ORDER,
            previous["src_seq"].alias("previous_seq"),
            stack_cases("field", value_pairs)
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "src_seq", "field", "drop_date", "previous_seq", "old_value", "new_value"
        )
    )


def find_date_order_errors(raw_df: DataFrame) -> DataFrame:
    """Return one row per line and violated date order rule, with the negative date difference in `days`."""
    date_cols = sorted({name for pair in DATE_ORDER_RULES.values() for name in pair})
    date_diffs = {
        rule: {"days": days_between(start, end)}
        for rule, (start, end) in DATE_ORDER_RULES.items()
    }
    return (
        clean_columns(raw_df, date_cols)
        .withColumns(
            {name: isolate_codegen(parse_date(F.col(name))) for name in date_cols}
        )
        .select("src_seq", stack_cases("rule", date_diffs))
        .filter(F.col("days") < 0)
    )


def group_linked_destinations(raw_df: DataFrame) -> DataFrame:
    """Group destination codes transitively linked by shared names. Each group is most likely one recoded facility."""
    variants_df = raw_df.select("codigo_destino", "punto_destino").distinct()
    normalized_df = materialize(
        variants_df.select(
            clean("codigo_destino").alias("node"),
            normalize_name(F.col("punto_destino")).alias("name"),
        ).filter(F.col("node").isNotNull()),
        "destination-names",
    )
    # Linking each code to the smallest code with the same name gives the same components as linking all pairs.
    hubs_df = (
        normalized_df.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("node").alias("hub"))
    )
    components_df = find_connected_components(
        skew_aware_join(normalized_df, hubs_df, "name"), "node", "hub"
    )
    group_sizes_df = components_df.groupBy("root").agg(
        (F.count("*") + 1).alias("group_size")
    )
    codes_df = (
        normalized_df.select("node")
        .distinct()
        .join(components_df, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    return skew_aware_join(codes_df, group_sizes_df, "root", "left").select(
        F.col("node").alias("codigo_destino"),
        F.col("root").alias("group_code"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )

"""The role-playing date dimension and its seven roles in the dispatch fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.dates import (
    date_key,
    parse_date,
    spanish_month,
    spanish_weekday,
)
from supplymart.functions.text import strip
from supplymart.schemas import EXIT_DATE

# Maps each date role to its source column in the feed. The fact table's key for a role is id_fecha_<role>.
DATE_ROLES = {
    "pedido": "fec_pedido",
    "emision_pecosa": "fec_emision_pecosa",
    "cargo_pecosa": "fecha_cargo_pecosa",
    "salida_almacen": EXIT_DATE,
    "vencimiento": "fec_vencimiento",
    "conciliacion": "fec_de_conciliacion",
    "anulacion": "fec_anulacion_de_pecosa",
}
# These roles use the sentinel PENDING_DATE_KEY, which has no calendar row, for events that have not happened.
OPEN_ENDED_ROLES = ("conciliacion", "anulacion")
PENDING_DATE_KEY = -1


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Build a calendar row for every day from the earliest to the latest value of `date_col`."""
    date_range_df = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return _derive_calendar_columns(
        date_range_df.select(F.explode("days").alias("fecha"))
    )


def build_missing_days(calendar_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Build the missing calendar rows for every year referenced by a raw or staged line.

    Only years present in the data are added, each in full, so a mistyped year does not generate centuries of rows.
    """
    date_strings_df = lines_df.select(
        F.explode(F.array(*DATE_ROLES.values())).alias("text")
    ).distinct()
    years_df = date_strings_df.select(
        F.trunc(parse_date(strip(F.col("text"))), "year").alias("start")
    ).distinct()
    dates_df = years_df.select(
        F.explode(F.sequence("start", F.last_day(F.add_months("start", 11)))).alias(
            "fecha"
        )
    )
    return _derive_calendar_columns(dates_df).join(
        calendar_df, "id_tiempo", "left_anti"
    )


def with_dates(
    facts_df: DataFrame, calendar_df: DataFrame, *roles: str, how: str = "inner"
) -> DataFrame:
    """Add `fecha_<role>` for each role. An inner join drops facts whose date key has no calendar row."""
    for role in roles:
        dates_df = calendar_df.select(
            F.col("id_tiempo").alias(f"id_fecha_{role}"),
            F.col("fecha").alias(f"fecha_{role}"),
        )
        facts_df = facts_df.join(dates_df, f"id_fecha_{role}", how)
    return facts_df


def _derive_calendar_columns(dates_df: DataFrame) -> DataFrame:
    date = F.col("fecha")
    return dates_df.select(
        date_key(date).alias("id_tiempo"),
        date,
        F.year(date).alias("anio"),
        F.month(date).alias("mes_num"),
        spanish_month(date).alias("mes_nombre"),
        F.quarter(date).alias("trimestre"),
        spanish_weekday(date).alias("dia_semana"),
    )

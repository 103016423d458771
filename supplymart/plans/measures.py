"""Shared measures and filters for the mart's reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.dates import days_between
from supplymart.plans.calendar import with_dates
from supplymart.sources.star import StarSchema

# A dispatch is late if it leaves the warehouse more than this many days after its voucher was issued.
SLA_DAYS = 30
MONEY_TYPE = "decimal(24,2)"


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def filter_active(facts: DataFrame) -> DataFrame:
    """Filter out cancelled facts and facts whose cancellation flag is null."""
    return facts.filter(~F.col("anulado"))


def get_shipped_facts(star: StarSchema, *columns: str) -> DataFrame:
    """Return active, shipped facts with the given columns, the issue and ship dates, and `lead_time` in days."""
    dated_facts = with_dates(
        filter_active(star.facts), star.calendar, "emision_pecosa", "salida_almacen"
    )
    date_columns = ("fecha_emision_pecosa", "fecha_salida_almacen")
    return dated_facts.select(
        *columns, *date_columns, days_between(*date_columns).alias("lead_time")
    )

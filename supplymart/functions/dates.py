"""Date parsing, date keys and calendar attributes for the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Matches dd/MM/yyyy dates that are valid in every year, so no leap-year check is needed.
_ALWAYS_VALID_DATE_PATTERN = (
    r"\A(?:(?:0[1-9]|1[0-9]|2[0-8])/(?:0[1-9]|1[0-2])|(?:29|30)/(?:0[13-9]|1[0-2])|31/(?:0[13578]|1[02]))"
    r"/[1-9][0-9]{3}\z"
)

SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
SPANISH_WEEKDAYS = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)


def parse_date(text: Column, accept_iso: bool = True) -> Column:
    """Parse a d/M/yyyy date, or also yyyy-MM-dd if `accept_iso` is set. Return null for invalid or padded input.

    The components are reordered for a plain cast, which is independent of the session's time zone and parser settings.
    """
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    year_first = F.when(
        text.rlike(_DAY_FIRST_PATTERN), F.concat_ws("-", year, month, day)
    )
    if accept_iso:
        year_first = year_first.when(text.rlike(_ISO_DATE_PATTERN), text)
    return year_first.try_cast("date")


def iso_date(text: Column) -> Column:
    """Format a date accepted by `parse_date` as yyyy-MM-dd. Most values take a fast path that skips parsing."""
    reordered = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(text.rlike(_ALWAYS_VALID_DATE_PATTERN), reordered).otherwise(
        parse_date(text).cast("string")
    )


def date_key(day: Column, missing: int | None = None) -> Column:
    """Return the date as a YYYYMMDD integer key, or `missing` if the date is null."""
    key = F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return key if missing is None else F.coalesce(key, F.lit(missing))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the days from `start` to `end`. Negative values are kept because they reveal data entry errors."""
    return F.datediff(end, start)


def year_month(day: Column) -> Column:
    """Format the date as yyyy-MM."""
    return F.substring_index(day.cast("string"), "-", 2)


def padded_month_name(day: Column) -> Column:
    """Return the English month name, right-padded to nine characters (the length of the longest name)."""
    return F.rpad(F.date_format(day, "MMMM"), 9, " ")


def spanish_month(day: Column) -> Column:
    """Return the month name in Spanish."""
    return F.element_at(F.lit(list(SPANISH_MONTHS)), F.month(day))


def spanish_weekday(day: Column) -> Column:
    """Return the weekday name in Spanish."""
    return F.get(F.lit(list(SPANISH_WEEKDAYS)), F.weekday(day))

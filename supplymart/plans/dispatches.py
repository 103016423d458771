"""Transform the raw dispatch feed into the standardized dataset and typed staging rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.dates import iso_date
from supplymart.functions.labels import parse_flag
from supplymart.functions.numbers import parse_decimal, parse_integer
from supplymart.functions.text import clean
from supplymart.operators.cleaning import clean_columns, drop_empty_rows
from supplymart.operators.columns import isolate_codegen
from supplymart.operators.validation import validate_rows
from supplymart.plans.landing import extract_records_by_header
from supplymart.schemas import (
    SOURCE_HEADERS,
    STAGED_DISPATCH,
    get_position_columns,
    get_varchar_limits,
)
from supplymart.sources.csv_files import MISSING_TOKENS

# A dispatch line is one lot of one product on one voucher.
LINE_KEY = ("n_pecosa", "codigo_siga", "lotes")
DATE_FIELDS = tuple(name for name in STAGED_DISPATCH if name.startswith("fec"))
MAX_DATE_CHARACTERS = 50

# Default values for the order fields of a line that was dispatched without an order.
DEFAULT_LABELS = {
    "estrategias": "NO ESPECIFICADO",
    "responsable": "NO ESPECIFICADO",
    "referencia_cd": "NO ESPECIFICADO",
    "anio_cd": "0",
    "n_cd": "0",
    "n_cargo_pecosa": "0",
}


def extract_from_files(
    parsed_df: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Extract raw dispatch lines from parsed landing files. Files with other schemas yield no rows."""
    return extract_records_by_header(
        parsed_df, SOURCE_HEADERS, "n_pecosa", missing_tokens
    )


def standardize(raw_df: DataFrame) -> DataFrame:
    """Drop empty rows, clean the 30 staging columns, format dates as ISO, parse the cancelled flag and fill defaults.

    Numeric columns remain strings. The source position columns come first.
    """
    non_empty_df = drop_empty_rows(
        raw_df.select(*get_position_columns(raw_df.columns), *STAGED_DISPATCH),
        STAGED_DISPATCH,
    )
    return clean_columns(non_empty_df, STAGED_DISPATCH).withColumns(
        {
            **{name: isolate_codegen(iso_date(F.col(name))) for name in DATE_FIELDS},
            **{
                name: F.coalesce(name, F.lit(label))
                for name, label in DEFAULT_LABELS.items()
            },
            "anulados": parse_flag(F.col("anulados")),
        }
    )


def validate_for_staging(standardized_df: DataFrame) -> DataFrame:
    """Run `validate_rows` to cast numeric columns and flag rows that violate the staging types or length limits."""
    return validate_rows(
        standardized_df, _numeric_conversions(), get_varchar_limits(STAGED_DISPATCH)
    )


def validate_source_records(records_df: DataFrame) -> DataFrame:
    """Validate the `cells` of the source system's own files for staging. Strings, including dates, are kept as is."""
    rules = {
        "too many fields": F.col("too_long"),
        "a cell holds a line break": F.col("as_written").rlike(r"[\r\n]"),
    }
    limits = get_varchar_limits(STAGED_DISPATCH) | dict.fromkeys(
        DATE_FIELDS, MAX_DATE_CHARACTERS
    )
    prepared_df = records_df.withColumnRenamed("record", "as_written").withColumn(
        "anulados", parse_flag(clean("anulados"))
    )
    return validate_rows(prepared_df, _numeric_conversions(), limits, rules).drop(
        "too_long", "as_written"
    )


def drop_missing_voucher(lines_df: DataFrame) -> DataFrame:
    """Drop lines without a voucher number, since they have no key to match them to their corrections."""
    return lines_df.filter(F.col("n_pecosa").isNotNull())


def _numeric_conversions() -> dict[str, Column]:
    decimals = {
        name: parse_decimal(F.col(name), STAGED_DISPATCH[name])
        for name in ("precio_unitario", "total")
    }
    return {"cantidades": parse_integer(F.col("cantidades")), **decimals}

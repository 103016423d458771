"""Extraction, cleaning, staging validation and data quality checks for the health facility registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from supplymart.functions.numbers import parse_number, normalize_decimal_separator
from supplymart.functions.text import normalize_label
from supplymart.operators.cleaning import clean_columns, drop_empty_rows
from supplymart.operators.sizing import spread
from supplymart.operators.validation import validate_rows
from supplymart.plans.landing import extract_records_by_header
from supplymart.schemas import (
    RAW_REGISTRY,
    STAGED_REGISTRY,
    get_position_columns,
    get_varchar_limits,
)

COORDINATE_NAMES = {"norte": "latitud", "este": "longitud"}


def from_files(parsed: DataFrame) -> DataFrame:
    """Extract raw registry rows from parsed landing files, ignoring files with other layouts."""
    return extract_records_by_header(
        parsed, {name: name for name in RAW_REGISTRY}, "cod_ue"
    )


def clean_registry(registry: DataFrame) -> DataFrame:
    """Return the position columns and the six staging fields as cleaned text, dropping rows where all six are empty."""
    selected = registry.withColumnsRenamed(COORDINATE_NAMES).select(
        *get_position_columns(registry.columns), *STAGED_REGISTRY
    )
    return clean_columns(drop_empty_rows(selected, STAGED_REGISTRY), STAGED_REGISTRY)


def check_for_staging(cleaned: DataFrame) -> DataFrame:
    """Flag cleaned rows that exceed the staging column lengths, using `validate_rows`."""
    return validate_rows(cleaned, limits=get_varchar_limits(STAGED_REGISTRY))


def summarize_quality_by_department(registry: DataFrame) -> DataFrame:
    """Count issues that affect enrichment: duplicate codes, corrupted text, and missing or out-of-range coordinates."""
    latitude = F.col("norte")
    longitude = F.col("este")
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    normalized = registry.select(
        "cod_ue",
        normalize_label(F.col("departamento")).alias("departamento"),
        F.concat_ws("", "nombre", "departamento", "provincia", "distrito")
        .contains("?")
        .alias("damaged"),
        *(
            parse_number(normalize_decimal_separator(F.col(name))).alias(name)
            for name in COORDINATE_NAMES
        ),
    )
    issue_counts = normalized.groupBy("departamento").agg(
        F.count("*").alias("row_count"),
        F.count("cod_ue").alias("shared_code"),
        F.count_if("damaged").alias("damaged_text"),
        F.count_if(~has_coordinates).alias("no_coordinates"),
        F.count_if(
            has_coordinates & ((F.abs(latitude) > 90) | (F.abs(longitude) > 180))
        ).alias("out_of_range"),
    )
    # Rows with a duplicate code = rows with a code - codes that occur once. This avoids a join back to the rows.
    unique_codes = (
        normalized.groupBy("cod_ue")
        .agg(
            F.count("cod_ue").alias("uses"), F.min("departamento").alias("departamento")
        )
        .filter(F.col("uses") == 1)
        .select("departamento", (-F.col("uses")).alias("shared_code"))
    )
    totals = [F.sum(name).alias(name) for name in issue_counts.columns[1:]]
    return (
        issue_counts.unionByName(unique_codes, allowMissingColumns=True)
        .groupBy("departamento")
        .agg(*totals)
    )

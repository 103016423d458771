"""Row validation: reject rows that violate the target schema instead of truncating or nulling their values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.operators.columns import isolate_codegen, compute_once
from supplymart.schemas import get_position_columns

REASON_COLUMN = "reason"
RECORD_COLUMN = "record"


def validate_rows(
    df: DataFrame,
    conversions: Mapping[str, Column] | None = None,
    limits: Mapping[str, int] | None = None,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply type conversions and flag rows that fail a conversion, exceed a length limit or violate a rule.

    `rules` maps each rejection reason to the condition that triggers it. A conversion fails when it turns a non-null
    value into null; null inputs always pass. Adds two columns that are null for valid rows: `reason` lists every
    violation, and `record` holds the original row as JSON.
    """
    conversions = conversions or {}
    converted_cols = {name: f"_converted_{name}" for name in conversions}
    errors = [
        F.when(
            F.col(name).isNotNull() & F.col(converted_col).isNull(),
            f"{name} does not fit its type",
        )
        for name, converted_col in converted_cols.items()
    ]
    errors += [
        F.when(F.length(name) > limit, f"{name} exceeds {limit} characters")
        for name, limit in (limits or {}).items()
    ]
    errors += [
        F.when(is_violated, reason) for reason, is_violated in (rules or {}).items()
    ]
    is_invalid = F.col("_faults") != ""
    typed_df = df.withColumns(
        {
            converted_cols[name]: isolate_codegen(expr)
            for name, expr in conversions.items()
        }
    )
    return compute_once(typed_df, _faults=F.concat_ws("; ", *errors)).select(
        *(
            F.col(converted_cols[name]).alias(name) if name in converted_cols else name
            for name in df.columns
        ),
        F.when(is_invalid, F.col("_faults")).alias(REASON_COLUMN),
        F.when(is_invalid, F.to_json(F.struct(*df.columns))).alias(RECORD_COLUMN),
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed `validate_rows`, without the validation columns."""
    return validated_df.filter(F.col(REASON_COLUMN).isNull()).drop(
        REASON_COLUMN, RECORD_COLUMN
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the source position, rejection reason and original record of the rows that failed `validate_rows`."""
    return validated_df.filter(F.col(REASON_COLUMN).isNotNull()).select(
        *get_position_columns(validated_df.columns), REASON_COLUMN, RECORD_COLUMN
    )

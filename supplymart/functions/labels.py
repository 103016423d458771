"""Boolean flags, risk bands and other categorical labels."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bounds of the high and medium risk bands.
HIGH_RISK_THRESHOLD = Decimal("0.70")
MEDIUM_RISK_THRESHOLD = Decimal("0.40")


def parse_flag(text: Column) -> Column:
    """Parse Si, Sí, True, No or False (case-insensitive) as a boolean. Return null for anything else."""
    return F.when(text.rlike(r"(?i)\A(?:no|false)\z"), False).when(
        text.rlike(r"(?i)\A(?:s[iíÍ]|true)\z"), True
    )


def map_values(
    value: Column, mapping: Mapping[object, object], default: object
) -> Column:
    """Map values using `mapping`, returning `default` for nulls and unmapped values."""
    return F.coalesce(
        *(F.when(value == source, target) for source, target in mapping.items()),
        F.lit(default)
    )


def risk_band(score: Column) -> Column:
    """Return the risk band label for a score, or null if the score is null."""
    return (
        F.when(score >= HIGH_RISK_THRESHOLD, "ALTO RIESGO")
        .when(score >= MEDIUM_RISK_THRESHOLD, "RIESGO MEDIO")
        .when(score.isNotNull(), "BAJO RIESGO")
    )


def storage_condition(cold_chain: Column) -> Column:
    """Label a cold-chain flag of 1 as refrigerated and any other value as dry cargo."""
    return map_values(cold_chain, {1: "REFRIGERADO"}, default="CARGA SECA")


def voucher_or_pending(voucher: Column) -> Column:
    """Return the voucher number, or a placeholder that keeps the line in the mart until its voucher is issued."""
    return F.coalesce(voucher, F.lit("PENDIENTE"))

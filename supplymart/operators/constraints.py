"""Validate table constraints that Parquet does not enforce."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.operators.joins import skew_aware_join


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. `foreign_keys` maps each column to the table and unique column it references."""

    primary_key: str
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)

    def listed(self) -> list[tuple[str, str]]:
        """Return all constraints as (column, rule) pairs."""
        return [
            (self.primary_key, "primary_key"),
            *((column, "foreign_key") for column in self.foreign_keys),
            *((column, "not_null") for column in self.not_null),
            *((column, "max_length") for column in self.max_length),
        ]


def find_violations(
    df: DataFrame, constraints: Constraints, read: Callable[[str], DataFrame]
) -> DataFrame:
    """Return `column_name`, `rule`, `row_id` (the primary key) and `rows` (the affected row count) per violation.

    `rows` exceeds 1 only for duplicate primary keys. `read` loads the tables referenced by foreign keys. Each rule type
    reads only the columns it needs, so text columns are never carried through a join.
    """
    key = F.col(constraints.primary_key)

    def make_labels(column: str, rule: str) -> list[Column]:
        return [F.lit(column).alias("column_name"), F.lit(rule).alias("rule")]

    violations_df = (
        df.groupBy(key.alias("row_id"))
        .agg(F.count("*").alias("rows"))
        .filter(F.col("row_id").isNull() | (F.col("rows") > 1))
        .select(*make_labels(constraints.primary_key, "primary_key"), "row_id", "rows")
    )
    for column, (table, target) in constraints.foreign_keys.items():
        fk_df = df.select(key, F.col(column).alias("_target")).filter(
            F.col("_target").isNotNull()
        )
        orphans_df = skew_aware_join(
            fk_df,
            read(table).select(F.col(target).alias("_target")),
            "_target",
            "left_anti",
        )
        violations_df = violations_df.union(
            orphans_df.select(*make_labels(column, "foreign_key"), key, F.lit(1))
        )

    checks = {
        (column, "not_null"): F.col(column).isNull() for column in constraints.not_null
    }
    checks |= {
        (column, "max_length"): F.length(column) > limit
        for column, limit in constraints.max_length.items()
    }
    if not checks:
        return violations_df
    failures = [
        F.when(is_violated, F.struct(*make_labels(*constraint)))
        for constraint, is_violated in checks.items()
    ]
    invalid_df = df.filter(F.coalesce(*failures).isNotNull())
    return violations_df.union(
        invalid_df.select(F.inline(F.array_compact(F.array(*failures))), key, F.lit(1))
    )

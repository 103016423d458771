"""Helpers for computing, resolving and reshaping columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.errors import MissingInput
from supplymart.schemas import TableSchema, to_spark_type


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, ensuring that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter and lambda that references it, re-evaluating
    it for each reference or array element. Wrapping the expression in a generator prevents this.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def isolate_codegen(expr: Column) -> Column:
    """Repeat `expr` without changing its value, so subexpression elimination generates a separate method for it.

    Otherwise all columns of a projection share one method. With dozens of long expressions that method is too large
    for the JIT compiler, and runs two to three times slower.
    """
    return F.least(expr, expr)


def stack_cases(label_column: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator that emits one row per case: the case name in `label_column`, followed by its columns."""
    structs = [
        F.struct(
            F.lit(case).alias(label_column),
            *(expr.alias(name) for name, expr in columns.items()),
        )
        for case, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def resolve_column(df: DataFrame, name: str) -> str:
    """Resolve a column name case-insensitively, preferring the uppercase form, then the lowercase form."""
    for candidate in (name.upper(), name.lower(), *df.columns):
        if candidate in df.columns and candidate.lower() == name.lower():
            return candidate
    raise MissingInput(f"column {name} not found among: {', '.join(df.columns)}")


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select and cast exactly the schema's columns, in schema order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (F.col(name) if name in existing_columns else F.lit(None))
            .cast(to_spark_type(declared_type))
            .alias(name)
            for name, declared_type in schema.items()
        ]
    )

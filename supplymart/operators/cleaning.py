"""DataFrame-level text cleaning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.text import clean, is_blank
from supplymart.operators.columns import isolate_codegen


def clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Collapse each value in `columns` to a single line, trim it, and convert empty strings to null."""
    return df.withColumns({name: isolate_codegen(clean(name)) for name in columns})


def drop_empty_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows in which all of `columns` are null or blank."""
    return df.filter(~is_blank(F.concat_ws("", *columns)))

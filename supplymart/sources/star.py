"""Storage-independent access to the five tables of the dispatch mart."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame


class StarSchema:
    """The mart's tables as DataFrames. `read_table` loads a table by name and is called lazily on first access."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self.read = read_table

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table, with one row per dispatch line."""
        return self.read("fact_distribucion")

    @cached_property
    def locations(self) -> DataFrame:
        """The destination dimension, the only one that grows with the fact table."""
        return self.read("dim_ubicacion")

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.read("dim_producto")

    @cached_property
    def strategies(self) -> DataFrame:
        """The strategy dimension: health programmes and their budget lines."""
        return self.read("dim_estrategia")

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension, keyed by YYYYMMDD."""
        return self.read("dim_tiempo")

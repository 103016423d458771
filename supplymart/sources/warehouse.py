"""The folder layout of a warehouse."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from supplymart.sources.star import StarSchema
from supplymart.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as `<root>/<namespace>/<name>`."""

    spark: SparkSession
    root: str

    def table(self, namespace: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{namespace}/{name}")

    def staging(self, name: str) -> Table:
        """Return a staging table for rows to be loaded into a mart."""
        return self.table("staging", name)

    def mart(self, name: str) -> Table:
        """Return a table of the dispatch star schema, or the request fact table that shares its dimensions."""
        return self.table("datamart", name)

    def voucher_mart(self, name: str) -> Table:
        """Return a table of the voucher star schema, which has six dimensions of its own."""
        return self.table("vouchers", name)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table holding rows rejected from table `name`, with their rejection reasons."""
        return self.table("quarantine", name)

    def report(self, name: str) -> Table:
        """Return a report table, which is fully refreshed on every run."""
        return self.table("reports", name)

    def star(self) -> StarSchema:
        """Return the dispatch mart's star schema."""
        return StarSchema(lambda name: self.mart(name).read())

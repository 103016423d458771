"""Read a data directory containing the feeds, the registry, a mart and a model, each table as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from supplymart.schemas import DATASET_LAYOUTS, to_ddl
from supplymart.sources import filesystem
from supplymart.sources.star import StarSchema

MAX_MICRO_BATCH_BYTES = 256 * 2**30
# By default, a file stream ignores files over a week older than the latest one, often skipping backfilled or moved files.
UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Dataset:
    """Reads tables with their declared schemas to avoid a schema inference job. A table is a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        filesystem.require_path(self.spark, self.path(name), f"table {name}")
        return self.spark.read.schema(to_ddl(DATASET_LAYOUTS[name])).parquet(
            filesystem.literal(self.path(name))
        )

    def stream(self, name: str, batch_bytes: int = MAX_MICRO_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream. Any backlog is processed in micro-batches of about `batch_bytes`."""
        filesystem.require_path(self.spark, self.path(name), f"table {name}")
        # A plain path would have to be a directory; a glob with one alternative also matches a single file.
        glob_pattern = f"{filesystem.literal(str(self.folder))}/{{{name}.parquet}}"
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(to_ddl(DATASET_LAYOUTS[name])).parquet(glob_pattern)

    def star(self) -> StarSchema:
        """Return the dispatch star schema backed by this dataset."""
        return StarSchema(self.read)

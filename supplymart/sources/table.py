"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes a folder before writing the new rows, so a failed job loses the table and readers see
partial loads. Here every write goes to a new folder and becomes visible when a numbered JSON manifest lists it:

    <table>/data/rows-<id>/part-*.parquet
    <table>/versions/0000000007.json        the schema, data paths and commit metadata

Data files are never modified or deleted, so a running query keeps reading the snapshot it started with. A table is
designed for one writer at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplymart.errors import ConcurrentChange, MissingInput
from supplymart.schemas import TableSchema, to_ddl
from supplymart.sources import filesystem

Transform = Callable[[DataFrame], DataFrame]
CommitMetadata = Mapping[str, object]

_FILE_PATH_COLUMN = "_stored_in"


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table."""

    number: int
    schema: StructType
    paths: Sequence[str]
    notes: CommitMetadata


_EMPTY_VERSION = TableVersion(0, StructType(), (), {})


def scan(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files or folders with an explicit schema.

    If there are no paths, return a DataFrame that the optimizer knows is empty.
    """
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*map(filesystem.literal, paths))


def _list_input_files(df: DataFrame) -> list[str]:
    return [unquote(uri) for uri in df.inputFiles()]


class Table:
    """A versioned table. The `notes` passed to a write are metadata committed with it to track load progress."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)

    def version(self) -> TableVersion:
        """Return the current version, whose number is 0 if the table does not exist."""
        manifest_name = filesystem.find_max_name(
            self.spark, f"{self.path}/versions", "*.json"
        )
        if manifest_name is None:
            return _EMPTY_VERSION
        manifest = json.loads(
            filesystem.read_bytes(self.spark, f"{self.path}/versions/{manifest_name}")
        )
        paths = [
            path if ":/" in path else f"{self.path}/{path}"
            for path in manifest["paths"]
        ]
        return TableVersion(
            manifest["number"],
            StructType.fromJson(manifest["schema"]),
            paths,
            manifest["notes"],
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() is not _EMPTY_VERSION

    def has_files(self) -> bool:
        """Check for data files without running a Spark job. False for a missing, new or truncated table."""
        return bool(self.version().paths)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        current = self._existing()
        return scan(self.spark, current.schema, current.paths)

    def files(self) -> list[str]:
        """List the Parquet files in the current version."""
        return _list_input_files(self.read())

    def superseded_files(self) -> list[str]:
        """List data files not referenced by the current version. They may be deleted while no job uses the table."""
        data_path = f"{self.path}/data"
        if not filesystem.exists(self.spark, data_path):
            return []
        all_files_df = self.spark.read.load(
            filesystem.literal(data_path), "binaryFile", recursiveFileLookup=True
        )
        return sorted(set(_list_input_files(all_files_df)).difference(self.files()))

    def create(self, schema: TableSchema) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.recreate(schema)
        return self

    def recreate(self, schema: TableSchema) -> None:
        """Create an empty table with the given schema, replacing any existing contents."""
        self.adopt([], StructType.fromDDL(to_ddl(schema)))

    def truncate(self) -> None:
        """Remove all rows, keeping the schema."""
        current = self._existing()
        if current.paths:
            self._commit(current, current.schema, [])

    def adopt(self, paths: Sequence[str], schema: StructType) -> None:
        """Replace the table's contents with existing Parquet data, without copying it."""
        self._commit(
            self.version(),
            schema,
            [filesystem.qualify_path(self.spark, path) for path in paths],
        )

    def add_columns(self, columns: StructType) -> None:
        """Add any of the given columns that are missing from the schema. They are null for existing rows."""
        current = self._existing()
        new_columns = [
            column for column in columns if column.name not in current.schema.names
        ]
        if new_columns:
            self._commit(
                current, StructType([*current.schema, *new_columns]), current.paths
            )

    def new_folder(self) -> filesystem.RunFolder:
        """Return a unique folder for new data files."""
        return filesystem.RunFolder(self.spark, f"{self.path}/data", "rows")

    def write_files(self, df: DataFrame) -> list[str]:
        """Write data under the table's folder and return its paths. The rows are not visible until committed."""
        folder = self.new_folder()
        df.write.parquet(folder.path)
        if scan(self.spark, df.schema, [folder.path]).isEmpty():
            folder.discard()
            return []
        return [folder.path]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. `df` may be derived from the table itself."""
        self._commit(self.version(), df.schema, self.write_files(df))

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        current = self.version()
        schema = df.schema if current is _EMPTY_VERSION else current.schema
        self._commit(
            current, schema, [*current.paths, *self.write_files(df.to(schema))], notes
        )

    def locate(self, *columns: str) -> DataFrame:
        """Read the given columns, plus a column with the name of each row's data file."""
        file_name = F.col("_metadata.file_name") if self.has_files() else F.lit("")
        return self.read().select(*columns, file_name.alias(_FILE_PATH_COLUMN))

    def files_of(self, matched_df: DataFrame) -> list[str]:
        """List the data files containing any row of `matched_df`, which must be derived from `locate`."""
        file_names = {
            unquote(row[_FILE_PATH_COLUMN])
            for row in matched_df.select(_FILE_PATH_COLUMN).distinct().collect()
        }
        return [path for path in self.files() if path.rpartition("/")[2] in file_names]

    def rewrite(
        self,
        files: Sequence[str],
        transform: Transform,
        added_paths: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite `files` by applying `transform` to their rows, and commit `added_paths` from `write_files` with them.

        No other files are read or rewritten.
        """
        current = self._existing()
        rewritten_paths = (
            self.write_files(
                transform(scan(self.spark, current.schema, files)).to(current.schema)
            )
            if files
            else []
        )
        self.swap(current, files, [*rewritten_paths, *added_paths], notes)

    def swap(
        self,
        current: TableVersion,
        removed_files: Sequence[str],
        added_paths: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> Sequence[str]:
        """Replace `removed_files` with `added_paths` from `write_files` in one commit. Return the retained paths."""
        retained_paths = current.paths
        if removed_files:
            current_files = set(
                _list_input_files(scan(self.spark, current.schema, current.paths))
            )
            if not current_files.issuperset(removed_files):
                raise ConcurrentChange(
                    f"{self.path} no longer holds the files to be rewritten"
                )
            retained_paths = sorted(current_files.difference(removed_files))
        self._commit(current, current.schema, [*retained_paths, *added_paths], notes)
        return retained_paths

    def _existing(self) -> TableVersion:
        current = self.version()
        if current is _EMPTY_VERSION:
            raise MissingInput(f"table not found: {self.path}")
        return current

    def _commit(
        self,
        base: TableVersion,
        schema: StructType,
        paths: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        schema = schema.toNullable()
        notes = {**base.notes, **(notes or {})}
        if (schema, list(paths), notes) == (base.schema, list(base.paths), base.notes):
            return
        next_version = base.number + 1
        relative_paths = [path.removeprefix(f"{self.path}/") for path in paths]
        manifest = json.dumps(
            {
                "number": next_version,
                "schema": schema.jsonValue(),
                "paths": relative_paths,
                "notes": notes,
            }
        )
        if not filesystem.create_file_atomically(
            self.spark,
            f"{self.path}/versions/{next_version:010}.json",
            manifest.encode(),
        ):
            raise ConcurrentChange(f"{self.path} was changed by another job")

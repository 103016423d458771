"""Write streams to tables with exactly-once semantics.

After a restart, Spark replays the unfinished micro-batch with the same batch ID. To make writes idempotent, each table
records its last batch ID in the same commit as that batch's rows and skips batches it has already committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from supplymart.jobs.loading import merge_into
from supplymart.sources.scratch import working_folder
from supplymart.sources.table import Transform, Table, scan
from supplymart.sources.warehouse import Warehouse

_LAST_BATCH_KEY = "last_batch"
_NUM_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, with a scratch `folder` that is deleted once the batch has been processed."""

    rows: DataFrame
    number: int
    folder: str

    def append_to(self, table: Table, df: DataFrame) -> None:
        """Append rows, unless the table has already committed this batch."""
        if self._is_new_to(table):
            table.append(df, {_LAST_BATCH_KEY: self.number})

    def merge_into(
        self, table: Table, df: DataFrame, keys: Sequence[str], reduce_fn: Transform
    ) -> None:
        """Upsert rows by `keys`, combining matches with `reduce_fn`, unless the table has already committed this batch."""
        if self._is_new_to(table):
            merge_into(
                table, reduce_fn(df), keys, reduce_fn, {_LAST_BATCH_KEY: self.number}
            )

    def _is_new_to(self, table: Table) -> bool:
        return self.number > table.version().notes.get(_LAST_BATCH_KEY, -1)


@dataclass(frozen=True)
class StreamStore:
    """The tables and checkpoints of a streaming job, stored together because neither is valid without the other.

    Without a trigger `interval` such as "5 minutes", a query stops after processing all available data.
    """

    warehouse: Warehouse
    name: str
    interval: str | None = None

    def table(self, name: str) -> Table:
        """Return one of the job's tables by name."""
        return self.warehouse.table(f"streams/{self.name}", name)

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Start or resume the query that passes each micro-batch to `batch_handler`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with working_folder(self.warehouse.spark, "batch") as folder:
                batch_handler(MicroBatch(batch_df, batch_id, folder))

        return self._start(stream_df.writeStream.foreachBatch(process_batch), "rows")

    def start_totals(self, totals_df: DataFrame, name: str) -> StreamingQuery:
        """Start or resume a low-cardinality streaming aggregation whose complete output overwrites table `name`."""
        table = self.table(name)
        writer = _limit_state_partitions(totals_df).writeStream.outputMode("complete")
        return self._start(
            writer.foreachBatch(lambda batch_df, _: table.replace(batch_df)), name
        )

    def _start(self, writer: DataStreamWriter, query_name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = (
            f"{self.warehouse.root}/streams/{self.name}/checkpoints/{query_name}"
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming job and its result table."""

    queries: Sequence[StreamingQuery]
    result: Table

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result, which has no columns if no input has ever arrived.

        If one query fails, the others are stopped.
        """
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in self.queries:
                query.stop()
        return (
            self.result.read()
            if self.result.exists()
            else scan(self.result.spark, StructType(), [])
        )


def _limit_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to a new session with the same configuration but a small number of shuffle partitions.

    A query keeps one state store per initial shuffle partition and commits all of them in every batch.
    """
    source_session = stream_df.sparkSession
    new_session = stream_df.sparkSession.newSession()
    view_name = f"stream_{uuid4().hex}"
    for key, value in source_session.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.shuffle.partitions", _NUM_STATE_PARTITIONS)
    stream_df.createGlobalTempView(view_name)
    try:
        return new_session.table(f"global_temp.{view_name}")
    finally:
        source_session.catalog.dropGlobalTempView(view_name)

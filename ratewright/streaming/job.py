"""Base class and shared settings for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ratewright.scratch import stored
from ratewright.session import changed_settings
from ratewright.sinks.keyed import KeyedTable
from ratewright.sinks.periods import DatePartitioner, Grain
from ratewright.sinks.tables import AppendLog
from ratewright.sizing import TASK_SIZE_SETTINGS

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in ``folder``. Reuse the folder to resume it.

    ``grain`` sets the partition granularity of the job's tables. A batch rewrites only the affected
    partitions. Use ``"day"`` once there is enough data per day to fill whole files.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: Grain = "month"):
        self.spark = spark
        self.folder = folder
        self.grain = grain

    @abstractmethod
    def writer(self, *inputs: Any) -> DataStreamWriter:
        """Build the stream writer for ``inputs`` without starting the query."""

    def start(
        self, *inputs: Any, partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query, passing ``inputs`` to ``writer``.

        ``trigger`` takes Spark's options, such as ``availableNow=True`` or ``processingTime="1 hour"``.
        ``partitions`` overrides the session's number of shuffle partitions; the number of state
        partitions is fixed by the first run.
        """
        writer = self.writer(*inputs)
        settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        # A streaming query snapshots the session configuration when it starts.
        with changed_settings(
            self.spark, STATE_STORE_SETTINGS | TASK_SIZE_SETTINGS | settings
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _keyed_table(
        self, name: str, schema: StructType, key: Sequence[str], date_column: str
    ) -> KeyedTable:
        partitioner = DatePartitioner(date_column, self.grain)
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, partitioner)

    def _append_log(self, name: str, schema: StructType) -> AppendLog:
        return AppendLog(self.spark, f"{self.folder}/{name}", schema)

    def _each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> DataStreamWriter:
        """Call ``handler`` with each micro-batch and a unique batch ID that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint yields new batch IDs.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch_df, f"{query_id}-{batch_no:09d}")

        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.outputMode(output_mode).foreachBatch(process_batch)

    def _keep_current(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> DataStreamWriter:
        """Upsert the groups updated by each micro-batch into ``table``."""

        def upsert_batch(batch_df: DataFrame, _: str) -> None:
            with stored(self.spark, batch_df, "changed") as updates_df:
                table.upsert(updates_df)

        return self._each_batch(aggregated_df, upsert_batch, "update")

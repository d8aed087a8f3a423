"""Read input tables as streams and run streaming queries that write to a :class:`Store`.

Offsets and state are checkpointed next to the output, so a job restarted on the same output
directory resumes where it stopped. Sinks upsert by key, so replaying a micro-batch is idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from fenscope.runtime import SHUFFLE_PARTITIONS, path_exists, get_shuffle_partitions
from fenscope.schema import TABLE_SCHEMAS, to_ddl
from fenscope.sources.store import Store
from fenscope.sources.tables import scan_folder, get_table_path

# State grows with the number of keys, so keep it in RocksDB rather than in executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query modifies session-wide state, so starts are serialized across threads.
_START_LOCK = threading.Lock()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass
class StreamRunner:
    """Context manager that runs a job's streaming queries and awaits their termination on exit.

    By default each query processes the available data and stops, which suits scheduled runs. Set
    ``every`` to a trigger interval, such as "1 minute", to keep them running. ``files_per_batch``
    limits the number of files per micro-batch.
    """

    store: Store
    every: str | None = None
    files_per_batch: int | None = None
    running: list[StreamingQuery] = field(default_factory=list)

    def __enter__(self) -> StreamRunner:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            while exc_type is None and self.running:
                if any(query.awaitTermination(1) for query in self.running):
                    break
        finally:
            for query in self.running:
                query.stop()

    def _reader(self) -> DataStreamReader:
        # By default Spark skips files over a week older than the newest, which can drop copied files.
        reader = self.store.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def table(self, data_dir: str, name: str) -> DataFrame:
        """Read an input table as a stream; files added to its directory are processed oldest first."""
        # A streaming source cannot be a single file, but it can be a glob pattern that matches one.
        return (
            self._reader()
            .schema(to_ddl(TABLE_SCHEMAS[name]))
            .parquet(get_table_path(data_dir, f"{{{name}}}"))
        )

    def files(self, source: str, name: str) -> DataFrame:
        """Read delivered files as a stream, from a table of files or from a plain directory."""
        if path_exists(self.store.spark, get_table_path(source, name)):
            return self.table(source, name)
        return scan_folder(self.store.spark, self._reader(), source)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows exactly once to the Parquet directory ``name`` and return it as a stream."""
        output_path = self.store.path(name)
        self._start(name, df.writeStream.format("parquet").option("path", output_path))
        return self._reader().schema(df.schema).parquet(output_path)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
    ) -> None:
        """Keep the table ``name`` in sync with a streaming aggregate by upserting the changed rows."""
        self.for_each_batch(
            name, df, lambda batch: self.store.upsert(name, batch, key, by)
        )

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> None:
        """Call ``handler`` with each micro-batch's new or changed rows to maintain the table ``name``.

        The handler must be idempotent, as a batch may be replayed. If a one-off run ends without
        creating the table, the handler is called with an empty batch to create it.
        """

        def process_batch(batch: DataFrame, _: int) -> None:
            handler(batch)

        with _START_LOCK:
            writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        self._start(name, writer)
        if not self.every and not self.store.exists(name):
            handler(self.store.spark.createDataFrame([], df.schema))

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", self.store.path(f"progress/{name}")
        )
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _START_LOCK, _default_state_settings(self.store.spark):
            query = writer.trigger(**trigger_options).start()
        self.running.append(query)
        if not self.every:
            query.awaitTermination()

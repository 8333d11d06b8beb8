"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.operators.features import Cutoffs
from fraudsieve.session import by_default
from fraudsieve.sources.commits import VersionedOutput

# State grows with the number of payments, so use RocksDB to keep it on disk instead of the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch id. Every job's
    :meth:`store` is idempotent, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @staticmethod
    def skip(batch_df: DataFrame) -> None:
        """Write a replayed batch of a stateful stream to the noop sink. Spark commits state only if the batch is read."""
        batch_df.write.format("noop").mode("append").save()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes all
        available data and then stops.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/progress")
        )
        # A query copies the session config when it starts.
        with by_default(self.spark, _STATE_DEFAULTS):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


def load_or_fit_cutoffs(
    spark: SparkSession, folder: str, fit: Callable[[], Cutoffs]
) -> Cutoffs:
    """Load the cutoffs of the stream in ``folder``. They are fitted and saved only once, before its first start."""
    cutoffs_output = VersionedOutput(spark, f"{folder}/cutoffs")
    if not cutoffs_output.exists():
        with cutoffs_output.replacing() as version_dir:
            fit().write(spark, version_dir)
    return Cutoffs.read(spark, cutoffs_output.current())

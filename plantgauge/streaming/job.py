"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job whose tables and checkpoints share one directory and are retained or deleted together.

    Args:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the job
            processes all available data and stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def run(self, *inputs: DataFrame) -> DataFrame:
        """Start the job, await termination, and return its result."""
        queries = self.start(*inputs)
        try:
            active_queries = queries
            while active_queries:
                # Poll the queries in turn so that a failure in any of them terminates the job.
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _writer(
        self, stream_df: DataFrame, checkpoint_name: str = "main"
    ) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_name}"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def _each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> list[StreamingQuery]:
        return [
            self._writer(stream_df).outputMode(mode).foreachBatch(process_batch).start()
        ]

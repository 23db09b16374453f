"""Shared pieces of the streaming jobs: file-stream sources and idempotent micro-batch commits.

Every stream processes micro-batches with ``foreachBatch`` and publishes each
one through a ``TableStore`` commit named after the micro-batch id. Spark's
checkpoint records which micro-batches finished; if a stop interrupts one,
Spark runs it again after the restart, and the store either finds its commit
(nothing to do) or finds no commit (the half-written folders are ignored and
the batch is redone). Either way each request is answered exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deanery.sources.store import TableStore


def stream_path(path: str) -> str:
    """A path the file-stream source accepts.

    The source wants a folder; a table stored as ``name.parquet`` may be a
    single file, so it is addressed through a glob that matches exactly that
    name (a glob may name a file or a folder alike).
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file) of Parquet request files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_stream(stream: DataFrame, store: TableStore, process: Callable[[DataFrame, str], None],
               name: str, once: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``process`` over micro-batches, committing each one under the id ``<name>@<n>``.

    With ``once`` the query reads everything available and stops
    (``availableNow``); otherwise it keeps running.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        commit_id = f"{name}@{batch_id}"
        if not store.committed(commit_id):
            process(batch, commit_id)

    writer = (stream.writeStream.foreachBatch(each).outputMode(output_mode)
              .option("checkpointLocation", f"{store.root}/checkpoints/{name}"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query

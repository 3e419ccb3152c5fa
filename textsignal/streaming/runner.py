"""Starting and finishing Structured Streaming queries.

Jobs here run either continuously (the caller keeps the query handles) or
``available_now``: every record present at start is processed, possibly in
several micro-batches, and the query stops.  Sinks are exactly-once file
sinks (their ``_spark_metadata`` log decides what readers see) or
``foreachBatch`` writers that overwrite the batch's own partition, so a
replayed epoch replaces its output instead of adding to it.
"""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from textsignal.sources.workspace import make_folder

ROWS_PRINTED = 10_000
# Write options of a folder that is also printed.
PRINTABLE = {"maxRecordsPerFile": str(ROWS_PRINTED)}


def start(
    stream: DataFrame,
    *,
    checkpoint: str,
    fmt: str | None = None,
    path: str | None = None,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    options: dict | None = None,
    foreach_batch=None,
    name: str | None = None,
) -> StreamingQuery:
    """Start one streaming query with its own checkpoint."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if options:
        writer = writer.options(**options)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt:
        writer = writer.format(fmt)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path) if path else writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for ``available_now`` queries to stop; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def drain(*queries: StreamingQuery) -> None:
    """Let endless queries, each fed by those before it, take all there is, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Prints a micro-batch, each row as a line of JSON with every cell whole.

    Spark's console table pads each cell to the longest one, so that a single long
    message would make every line as long.  The driver holds one partition at a time.
    """
    print(f"-------------------------------------------\nBatch: {batch_id}\n-------------------------------------------")
    lines = batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    sys.stdout.writelines(f"{line}\n" for line, in lines.toLocalIterator())
    sys.stdout.flush()


def print_committed(spark: SparkSession, folder: str, schema: str | StructType, *, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Prints, untruncated, the rows that another query commits to ``folder``.

    The other query writes with :data:`PRINTABLE`, so a micro-batch of one file
    has at most that many rows, and the driver never holds more.
    """
    make_folder(spark, folder)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).format(fmt).load(folder)
    return start(rows, checkpoint=checkpoint, foreach_batch=print_rows, available_now=False)


def run_steps(spark: SparkSession, steps: int, run: Callable[[int], None], *, checkpoint: str, pause_seconds: float = 0) -> None:
    """Calls ``run`` for each step from 0 in a micro-batch of its own, at least ``pause_seconds`` apart.

    A restart with the same checkpoint goes on after the last step that ended; one
    that was cut short runs again, so steps replace what they wrote before.
    """
    started = [-math.inf]

    def step(_: DataFrame, batch: int) -> None:
        if batch < steps:
            # A trigger interval alone is kept to the clock's multiples of it, so the first pause could be shorter.
            time.sleep(max(0.0, started[0] + pause_seconds - time.monotonic()))
            started[0] = time.monotonic()
            run(batch)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    query = start(ticks, checkpoint=checkpoint, foreach_batch=step, available_now=False, processing_time=f"{pause_seconds} seconds")
    # Progress is reported once a step is in the checkpoint, so a restart does not run it again.
    ended = lambda: (query.lastProgress or {"batchId": -1})["batchId"] >= steps - 1
    while query.isActive and not ended():
        time.sleep(0.05)
    query.stop()
    if not ended():
        raise RuntimeError(f"a step failed: {query.exception()}")


def overwrite_epoch(path: str, fmt: str = "parquet", options: dict | None = None, partition_col: str = "epoch"):
    """A ``foreachBatch`` function writing each epoch to its own partition.

    A retried epoch overwrites its own folder only, so the sink stays
    exactly-once although ``foreachBatch`` is at-least-once.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = batch.withColumn(partition_col, F.lit(int(epoch_id)))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**(options or {}))
            .partitionBy(partition_col)
            .format(fmt)
            .save(path)
        )

    return write

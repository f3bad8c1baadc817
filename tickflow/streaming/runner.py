"""Starting and finishing streaming queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def writer_generation(source_generation: str, checkpoint: str) -> str:
    """Partition tag of one writer: the source generation plus a digest of its checkpoint.

    Batch numbers restart with a new checkpoint; tagging partitions with the
    checkpoint keeps a new writer from overwriting an old writer's batches,
    while a restart on the same checkpoint overwrites its own replayed batch.
    """
    digest = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]
    return f"{source_generation}-{digest}"


ADAPTIVE = "spark.sql.adaptive.enabled"
ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def start_foreach_batch(
    stream: DataFrame,
    fn,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start `stream` into `fn(batch_df, batch_id)` with progress kept in `checkpoint`.

    `available_now=True` processes everything available, in as many
    micro-batches as the source limits allow, then stops; otherwise the
    query runs continuously (every `processing_time` if given).

    Spark turns adaptive execution off for streams, since their state needs a fixed
    number of partitions. What `fn` runs on a batch has no such state, so there the
    session's own setting holds: a small batch takes a few tasks and files, not hundreds.
    """
    adaptive = stream.sparkSession.conf.get(ADAPTIVE)

    def process(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = {name: conf.get(name) for name in (ADAPTIVE, ADAPTIVE_CACHE)}
        conf.set(ADAPTIVE, adaptive)
        conf.set(ADAPTIVE_CACHE, adaptive)  # also for what `fn` keeps in memory
        try:
            fn(batch, batch_id)
        finally:
            for name, value in before.items():
                conf.set(name, value)

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def await_completion(query: StreamingQuery) -> None:
    """Block until a bounded (availableNow) query ends; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")

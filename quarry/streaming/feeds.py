"""Delivered rating files loaded, or merged into the store, as they arrive.

Each micro-batch is one load of :mod:`quarry.plans.feeds` named after its stream and
batch, so a batch replayed after a failure completes its own load and nothing else;
lines that an earlier batch loaded are skipped, so a file delivered twice loads
once. The checkpoint records which source files were
read, so a restart continues with the files not yet seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import feeds


# Batches between compactions of the streamed rating store.
COMPACT_EVERY = 20


def _load_id(checkpoint: str, batch_id: int) -> str:
    """Names a batch of one stream: the same after a restart, and another for a stream with its own checkpoint."""
    return f"batch-{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex}-{batch_id:012d}"


def start_ingest(lines: DataFrame, store: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append the valid lines of each new batch of delivered files to ``store``."""
    def load(batch: DataFrame, batch_id: int) -> None:
        feeds.load_lines(batch, store, _load_id(checkpoint, batch_id))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_upsert(lines: DataFrame, store: str, checkpoint: str,
                 available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge each new batch of delivered files into the rating store.

    Each batch commits its lines as one load, which readers of
    :func:`feeds.current_ratings` merge on read, so a batch costs what its
    files cost. Every ``compact_every``-th batch also folds the loads into a
    new base version, bounding the work of readers.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        fold = (batch_id + 1) % compact_every == 0
        feeds.upsert(batch.sparkSession, store, batch, _load_id(checkpoint, batch_id),
                     version=batch_id + 1 if fold else None, compact_now=fold)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

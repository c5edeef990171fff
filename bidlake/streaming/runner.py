"""Starting streaming queries, and running them until their input is consumed.

The checkpoint folder holds source offsets and operator state, so a later call
with the same folder resumes where an earlier one stopped.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, every: str = "0 seconds") -> StreamingQuery:
    """Start ``writer`` with a micro-batch ``every`` so often; it runs until it is stopped."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def run_until_idle(writer: DataStreamWriter, checkpoint: str, every: str = "0 seconds") -> StreamingQuery:
    """Run ``writer`` batch by batch until its source has nothing new and no state is left to emit."""
    query = start(writer, checkpoint, every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Run ``writer`` over what is available now.

    There is no time limit unless ``timeout_s`` sets one; then input left at its end
    raises, and the next call goes on from there.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        done = q.awaitTermination() if timeout_s is None else q.awaitTermination(timeout_s)
        if done is False:
            raise TimeoutError(f"the stream had input left after {timeout_s} s; run it again to resume")
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q

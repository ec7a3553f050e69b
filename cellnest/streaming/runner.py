"""Running a streaming query to completion over what has arrived so far."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Starting again with the same checkpoint resumes where the last run stopped,
    so a stop and restart neither loses nor repeats input.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()

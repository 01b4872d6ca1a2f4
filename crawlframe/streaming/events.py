"""Late-event filtering and deduplication for event streams."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Events that reach the log more than this long after their start time are excluded from all live views.
WATERMARK_DELAY = "10 minutes"


def drop_late_events(events: DataFrame) -> DataFrame:
    """Drop events delayed by more than `WATERMARK_DELAY`. Evaluated per row, independent of micro-batch boundaries."""
    return events.where(f"arrived_at <= ts + INTERVAL {WATERMARK_DELAY}")


def deduplicate_stream(
    stream: DataFrame, key: str, event_time: str | None = None, alike: str | None = None
) -> DataFrame:
    """Deduplicate a stream by `key`.

    With an `event_time` column, the result has a watermark and a key's state is evicted once a duplicate would be
    late; without one, state is retained indefinitely. Streaming `dropDuplicates` does no map-side combine, so each
    Arrow batch is deduplicated before the shuffle in case one event is heavily duplicated.

    `alike` names an optional secondary key that marks rows as interchangeable. It is only deduplicated map-side, so at
    least one row per value is kept. Rows where it is null are unaffected, and the column is dropped from the result.
    """
    locally_deduplicated = stream.mapInArrow(
        partial(_deduplicate_batches, key, alike), stream.schema
    )
    if alike:
        locally_deduplicated = locally_deduplicated.drop(alike)
    if event_time is None:
        return locally_deduplicated.dropDuplicates([key])
    # Add one second because Spark drops rows exactly on the watermark, which `drop_late_events` still accepts.
    return locally_deduplicated.withWatermark(
        event_time, f"{WATERMARK_DELAY} 1 second"
    ).dropDuplicates([key, event_time])


def _deduplicate_batches(
    key: str, alike: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deduplicated = _deduplicate_by_column(batch, key)
        if alike:
            yield _deduplicate_by_column(
                deduplicated.filter(deduplicated[alike].is_valid()), alike
            )
            deduplicated = deduplicated.filter(deduplicated[alike].is_null())
        yield deduplicated


def _deduplicate_by_column(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    return batch.take(pc.index_in(pc.unique(batch[column]), batch[column]))

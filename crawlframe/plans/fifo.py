"""A persistent FIFO frontier with a seen set. Each operation's cost is proportional to the rows it pushes or pops.

Entries are numbered on push and written once, in segments named after their last position. A pop reads the head
segments, advances a cursor and frees the fully consumed segments.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from crawlframe.operators.frontier import get_first_candidates
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate
from crawlframe.sources.keyed import KeyedStore
from crawlframe.sources.scratch import scratch_scope
from crawlframe.sources.store import Store, partition_value

_ENTRY_SCHEMA = "queue_pos bigint, url string, depth int, pushed_round int"
_TABLE_SCHEMAS = {
    "seen": "url string",
    "queue": _ENTRY_SCHEMA,
    "popped": f"{_ENTRY_SCHEMA}, popped_round int",
}
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class FifoFrontier(KeyedStore):
    """A deduplicating URL queue. Every operation is a single, idempotent commit."""

    partitions = {"queue": ["last_pos"], "popped": ["round"]}
    # Small pages let the Parquet reader skip positions outside the requested range within a segment.
    write_options = {"parquet.page.row.count.limit": "1000"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        segment_rows: int = 250_000,
    ):
        super().__init__(spark, folder, _TABLE_SCHEMAS, {"seen": "url"})
        self._segment_rows = segment_rows

    def take_over(self, items_df: DataFrame, visited: DataFrame) -> None:
        """Import all `(item_id, url, depth)` rows as round 0, keeping duplicates. Mark them and `visited` as seen."""
        if not self.has("import"):
            with scratch_scope(self.spark):
                seen_df = self.unseen(
                    "seen",
                    visited.select("url").union(items_df.select("url")).distinct(),
                )
                self._append(
                    _build_position_window(items_df, "item_id"), seen_df, 0, "import"
                )

    def push(self, candidates_df: DataFrame, round_no: int) -> None:
        """Enqueue the first occurrence of each unseen, non-empty URL in the `(candidate_id, url, depth)` rows."""
        if not self.has(f"push-{round_no}"):
            deduped_df = get_first_candidates(candidates_df)
            # With a large seen set, the candidates are read twice: once to find their shards and once for the join.
            with scratch_scope(self.spark), (
                nullcontext()
                if self.is_small("seen")
                else _persist_temporarily(deduped_df)
            ):
                window = _build_position_window(
                    self.unseen("seen", deduped_df), "candidate_id"
                )
                self._append(window, window.rows, round_no, f"push-{round_no}")
            self.tidy("seen")
            self.free()

    def pop(self, size: int, round_no: int) -> DataFrame:
        """Dequeue up to `size` pending entries. Repeating the call for the same round returns the same batch."""
        if size < 0:
            raise ValueError("size must not be negative")
        head = self.note("n_popped")
        new_head = min(head + size, self.note("n_pushed"))
        segment_ends = {
            folder: int(partition_value(folder)) for folder in self.paths("queue")
        }
        last_end = min(
            (end for end in segment_ends.values() if end >= new_head), default=0
        )
        batch_df = self.read_folders(
            "queue", [folder for folder, end in segment_ends.items() if end <= last_end]
        )
        batch_df = batch_df.where(col("queue_pos").between(head + 1, new_head))
        self.commit(
            append={
                "popped": batch_df.withColumns(
                    dict.fromkeys(["popped_round", "round"], lit(round_no))
                )
            },
            retire=[folder for folder, end in segment_ends.items() if end <= new_head],
            notes={"n_popped": new_head},
            label=f"pop-{round_no}",
        )
        self.free()
        return self.read_folders(
            "popped",
            [
                path
                for path in self.paths("popped")
                if partition_value(path) == str(round_no)
            ],
        )

    def waiting(self) -> DataFrame:
        """Return the entries that have not been popped."""
        return self.read("queue").where(col("queue_pos") > self.note("n_popped"))

    def entries(self) -> DataFrame:
        """Return every entry ever enqueued. `popped_round` is null for pending entries."""
        return self.read("popped").unionByName(self.waiting(), allowMissingColumns=True)

    def _append(
        self, window: ChunkedWindow, seen_df: DataFrame, round_no: int, label: str
    ) -> None:
        tail = self.note("n_pushed")
        segment_rows = self._segment_rows
        numbered_df = window.with_running(place=RunningAggregate("sum", "1")).rows
        entries_df = numbered_df.selectExpr(
            f"{tail}L + place AS queue_pos",
            "url",
            "depth",
            f"{round_no} AS pushed_round",
        )
        last_pos = expr(
            f"least((queue_pos + {segment_rows - 1}) DIV {segment_rows} * {segment_rows}, {tail + window.n_rows}L)"
        )
        tables = {"queue": entries_df.withColumn("last_pos", last_pos), "seen": seen_df}
        self.commit(
            append=tables, notes={"n_pushed": tail + window.n_rows}, label=label
        )


def replay_candidates(
    frontier: FifoFrontier, candidates_df: DataFrame, period_s: int, pop_size: int
) -> None:
    """Run one round per non-empty `found_at` period, aligned to midnight UTC: push its candidates, then pop a batch.

    The candidates are scanned once and partitioned by period. Completed rounds are skipped on restart.
    """
    with scratch_scope(frontier.spark):
        period_store = _CandidatesByPeriod(
            frontier.spark,
            None,
            {"offers": "candidate_id bigint, url string, depth int"},
        )
        period_start_sql = (
            f"unix_micros(found_at) - pmod(unix_micros(found_at), {period_s * 10**6}L)"
        )
        period_store.commit(
            append={
                "offers": candidates_df.withColumn("period", expr(period_start_sql))
            }
        )
        for round_no, folder in enumerate(
            sorted(
                period_store.paths("offers"),
                key=lambda path: int(partition_value(path)),
            ),
            1,
        ):
            frontier.push(period_store.read_folders("offers", [folder]), round_no)
            frontier.pop(pop_size, round_no)


class _CandidatesByPeriod(Store):
    partitions = {"offers": ["period"]}


@contextmanager
def _persist_temporarily(rows: DataFrame) -> Iterator[None]:
    """Persist `rows` to executor disk for the duration of the block, letting Spark coalesce the cached partitions."""
    conf = rows.sparkSession.conf
    is_unset = conf.get(_COALESCE_CACHED_SETTING, None) is None
    if is_unset:
        conf.set(_COALESCE_CACHED_SETTING, "true")
    try:
        rows.persist(StorageLevel.DISK_ONLY)
    finally:
        if is_unset:
            conf.unset(_COALESCE_CACHED_SETTING)
    try:
        yield
    finally:
        rows.unpersist()


def _build_position_window(rows: DataFrame, order_col: str) -> ChunkedWindow:
    return ChunkedWindow.of(
        rows.selectExpr("0 AS line", order_col, "url", "depth"), ["line"], [order_col]
    )

"""Tests for the persistent FIFO queue: ordering, restart recovery and the cost of each operation."""

import pytest
from pyspark import StorageLevel

from crawlframe.operators.frontier import get_first_candidates
from crawlframe.plans.fifo import FifoFrontier
from tests.helpers import assert_same_rows, make_df, collect_rows, stored_rows

CANDIDATES_SCHEMA = "candidate_id bigint, url string, depth int"


def test_operations_are_idempotent_across_restarts(spark, tmp_path):
    def reopen_queue() -> FifoFrontier:
        return FifoFrontier(spark, str(tmp_path), segment_rows=2)

    items = make_df(
        spark,
        "item_id bigint, url string, depth int",
        [(9, "a", 1), (3, "b", 0), (5, "a", 2)],
    )
    new_rows = [(4, "d", 0), (2, "d", 7), (2, "d", 7), (3, "c", 1)]
    rejected_rows = [(1, "a", 0), (0, "v", 0), (5, "", 0)]
    candidates = make_df(spark, CANDIDATES_SCHEMA, new_rows + rejected_rows)
    for _ in range(2):
        reopen_queue().take_over(items, make_df(spark, "url string", [("v",)]))
        reopen_queue().push(candidates, 1)
        assert_same_rows(
            reopen_queue().pop(4, 1).select("queue_pos", "url"),
            [(1, "b"), (2, "a"), (3, "a"), (4, "d")],
        )
    assert collect_rows(reopen_queue().waiting()) == [(5, "c", 1, 1)]
    assert [
        reopen_queue().pop(size, round_no).count()
        for round_no, size in [(2, 0), (3, 9), (4, 9)]
    ] == [0, 1, 0]
    reopen_queue().push(candidates, 5)
    assert_same_rows(
        reopen_queue().entries().where("pushed_round > 0"),
        [(4, "d", 7, 1, 1), (5, "c", 1, 1, 3)],
    )


def test_push_and_pop_access_only_head_and_tail_segments(spark):
    queue = FifoFrontier(spark, segment_rows=10_000)
    segments_read = []
    items = spark.range(150_000).selectExpr(
        "-id AS item_id", "string(id) AS url", "0 AS depth"
    )
    queue.take_over(items, items.limit(0))
    segments = queue.paths("queue")
    read_folders = queue.read_folders
    queue.read_folders = lambda table, paths: segments_read.extend(
        set(paths) & set(segments)
    ) or read_folders(table, paths)

    queue.push(make_df(spark, CANDIDATES_SCHEMA, [(0, "new", 1), (1, "17", 1)]), 1)
    assert_same_rows(
        queue.pop(12_000, 1).selectExpr("min(int(url))", "count(*)"),
        [(138_000, 12_000)],
    )
    assert (
        len(segments_read) == 2 and len(set(segments) - set(queue.paths("queue"))) == 1
    )
    row_counts = {
        table: stored_rows(queue.folder, table) for table in ("queue", "popped", "seen")
    }
    assert row_counts == {"queue": 140_001, "popped": 12_000, "seen": 150_001}


@pytest.mark.parametrize("broadcast_bytes", ["-1", "20000", "10m"])
def test_push_scans_candidates_once_and_uses_few_tasks_for_small_input(
    spark, broadcast_bytes
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sc = spark.sparkContext
    job_group = f"push-{broadcast_bytes}"
    queue = FifoFrontier(spark)
    rows_read = sc.accumulator(0)
    visited = spark.range(20_000).selectExpr("string(id) AS url")
    queue.take_over(
        make_df(spark, "item_id bigint, url string, depth int", []), visited
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    original_conf = spark.conf.getAll
    rows = [
        (5, "new", 0),
        (3, "new", None),
        (3, "new", None),
        (1, "17", 0),
        (0, None, 0),
        (2, "", 0),
    ]
    candidates = make_df(spark, CANDIDATES_SCHEMA, rows).mapInArrow(
        count_rows, CANDIDATES_SCHEMA
    )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    queue.push(candidates, 1)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows_read.value == len(rows) and collect_rows(queue.waiting()) == [
        (1, "new", None, 1)
    ]
    assert (
        get_first_candidates(candidates).storageLevel == StorageLevel.NONE
        and spark.conf.getAll == original_conf
    )
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for stage in stages if (info := tracker.getStageInfo(stage)))
        < 200
    )
    queue.push(candidates.limit(0), 2)
    assert queue.entries().count() == 1

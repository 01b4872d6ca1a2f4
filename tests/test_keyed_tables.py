"""Tests for how much data is scanned, shuffled and rewritten in tables sharded by key."""

import re

from crawlframe.operators.frontier import deduplicate_by_min_depth
from crawlframe.plans.state import CrawlState
from crawlframe.plans.web import BucketedWeb, CapturedWeb
from crawlframe.sources import keyed
from crawlframe.sources.archive import PageArchive
from crawlframe.sources.keyed import MIN_SHARDS_SETTING, KeyedStore
from crawlframe.sources.store import partition_value
from crawlframe.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    exchanged_columns,
    make_df,
    physical_plan,
    collect_rows,
    rows_scanned,
    stored_rows,
)


def spark_without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def writes(spark, keys: range, version: int):
    return spark.range(keys.start, keys.stop, 1, 1).selectExpr(
        *(f"id + {version * 10**6} AS put_id", "string(id) AS store_key", "'u' AS url"),
        f"timestamp_seconds({version}) AS saved_at",
        f"binary(repeat(sha2(concat(id, '/{version}'), 512), 8)) AS body",
    )


def shards_read(df) -> set[str]:
    return {
        match[1]
        for path in df.inputFiles()
        if (match := re.search(r"/shard_of_\d+=(\d+)/", path))
    }


def test_multi_host_batch_shuffles_only_incoming_urls(spark):
    session = spark_without_broadcasts(spark)
    state = CrawlState(session)
    url_expr = "concat('http://h', id % 500, '.test/', id) AS url"
    for start in (0, 10_000):
        state.enqueue(
            session.range(start, start + 10_000).selectExpr(url_expr, "0 AS depth"),
            "link",
        )
    for n_partitions in (2, 4, 64):
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        unseen_df = state.unseen(
            "visited",
            deduplicate_by_min_depth(
                session.range(15_000, 25_000).selectExpr(url_expr, "id AS depth")
            ),
        )
        stored_side_plan = physical_plan(unseen_df).partition("Range")[2]
        assert (
            "Exchange" not in stored_side_plan and "Bucketed: true" in stored_side_plan
        )
        assert "Sort" not in stored_side_plan
        assert_same_rows(unseen_df.select("depth"), zip(range(20_000, 25_000)))


def test_large_batch_falls_back_to_sort_merge_join_without_shuffling_stored_rows(
    spark, monkeypatch
):
    session = spark_without_broadcasts(spark)
    store = KeyedStore(session, None, {"seen": "id bigint"}, {"seen": "id"})
    store.commit(append={"seen": session.range(5000)})
    monkeypatch.setattr(keyed, "_MOST_HASHED_BYTES", 50_000)
    for width, join_strategy in [(1, "ShuffledHashJoin"), (2000, "SortMergeJoin")]:
        unseen_df = store.unseen(
            "seen",
            session.range(4900, 5100).selectExpr(
                "id", f"repeat('x', {width}) AS filler"
            ),
        )
        assert (
            join_strategy in physical_plan(unseen_df)
            and "Exchange" not in physical_plan(unseen_df).partition("Range")[2]
        )
        assert_same_rows(unseen_df.select("id"), zip(range(5000, 5100)))


def test_large_batch_prefilters_stored_rows_by_join_key(spark):
    session = spark_without_broadcasts(spark)
    store = KeyedStore(
        session, None, {"hosts": "free_ms bigint, id bigint"}, {"hosts": "id"}
    )
    for free_ms in (1, 2):
        store.commit(
            append={
                "hosts": session.range(20_000).selectExpr("id", f"{free_ms} AS free_ms")
            }
        )
    matched_df = store.for_join(
        "hosts", session.range(9000).selectExpr("int(id % 3000) AS id")
    )
    assert "free_ms" not in exchanged_columns(matched_df)
    assert_same_rows(
        matched_df, [(free_ms, key) for free_ms in (1, 2) for key in range(3000)]
    )


def test_small_batch_prunes_unrelated_shards(spark):
    session = spark.newSession()
    session.conf.set(MIN_SHARDS_SETTING, "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    store = KeyedStore(session, None, {"seen": "id bigint"}, {"seen": "id"})
    store.commit(append={"seen": session.range(5000)})
    unseen_df = store.unseen("seen", session.range(4998, 5002))
    assert len(shards_read(unseen_df)) <= 4 and "Bucketed: false" in physical_plan(
        unseen_df
    )
    assert_same_rows(unseen_df, [(5000,), (5001,)])


def test_visit_prunes_shards_and_does_not_shuffle_bodies(spark, sample_dir):
    responses, robots_files, frontier = read_tables(
        spark_without_broadcasts(spark),
        sample_dir,
        "responses",
        "robots_files",
        "frontier",
    )
    web = BucketedWeb(responses, robots_files)
    queue = frontier.select("url").distinct()
    visits = web.visit(queue, "all")
    compared_columns = ("url", "outcome", "body")
    assert "url" in exchanged_columns(visits) and "body" not in exchanged_columns(
        visits
    )
    assert not re.search(r"Sort\nInput.*\bbody#", physical_plan(visits, "formatted"))
    expected = CapturedWeb(responses, robots_files).visit(queue, "all")
    assert_same_rows(
        visits.select(*compared_columns),
        collect_rows(expected.select(*compared_columns)),
    )
    assert len(shards_read(web.visit(queue.orderBy("url").limit(1), "one"))) == 1
    queue.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "body" not in exchanged_columns(web.visit(queue, "with broadcasts"))


def test_visit_reads_policies_only_for_queued_hosts(spark):
    session = spark_without_broadcasts(spark)
    robots_files = session.range(2000).selectExpr(
        *(
            "id AS fetch_id",
            "concat('h', id, '.test') AS host",
            "timestamp_seconds(0) AS fetched_at",
        ),
        *("200 AS status_code", r"concat('User-agent: *\nDisallow: /', id) AS body"),
    )
    expected = [
        ("http://h7.test/7", False),
        ("http://h7.test/8", True),
        ("http://new.test/7", True),
        ("%", False),
    ]
    web = BucketedWeb(make_df(session, "responses", []), robots_files)
    queue = make_df(session, "url string", [(url,) for url, _ in expected])
    policies = web.policies(queue)
    assert collect_rows(policies.select("host")) == [
        ("h7.test",)
    ] and "rules" not in exchanged_columns(policies)
    assert 1 <= len(shards_read(policies)) <= 3
    assert_same_rows(web.gate(queue).select("url", "allowed"), expected)


def test_small_archive_lookup_prunes_partitions(spark):
    session = spark_without_broadcasts(spark)
    session.conf.set(MIN_SHARDS_SETTING, "8")
    archive = PageArchive(session)
    keys_df = make_df(session, "store_key string", [("17",), ("17",), ("missing",)])
    archive.upsert(writes(session, range(60_000), 0))
    loaded_df = archive.load(keys_df)
    assert len(shards_read(loaded_df)) <= 2 and "body" not in exchanged_columns(
        loaded_df
    )
    assert rows_scanned(archive.near("objects", keys_df)) < 3000
    assert collect_rows(loaded_df.select("store_key")) == [("17",)]


def test_archive_read_amplification_is_bounded_after_repeated_upserts(spark):
    archive = PageArchive(spark, readers_s=0)
    row_counts = []
    for version in range(8):
        archive.upsert(writes(spark, range(100), version), label=f"batch-{version}")
        row_counts.append(stored_rows(archive.folder, "objects"))
    assert max(row_counts) <= 300
    assert_same_rows(
        archive.objects().select("put_id", "n_writes"),
        [(7 * 10**6 + key, 8) for key in range(100)],
    )


def test_only_modified_shards_are_compacted(spark):
    archive = PageArchive(spark, readers_s=0)
    archive.upsert(writes(spark, range(2000), 0))
    initial_paths = archive.paths("objects")
    for version in range(1, 5):
        archive.upsert(writes(spark, range(1), version))
    assert (
        archive.paths("objects")[:-1] == initial_paths
        and stored_rows(archive.folder, "objects") == 2001
    )
    assert collect_rows(
        archive.objects().where("store_key = '0'").select("put_id", "n_writes")
    ) == [(4 * 10**6, 5)]


def test_table_is_resharded_when_shards_exceed_size_limit(spark, tmp_path, monkeypatch):
    store = KeyedStore(
        spark, str(tmp_path / "a table's 100%"), {"seen": "id bigint"}, {"seen": "id"}
    )
    store.commit(append={"seen": spark.range(50_000)})
    n_shards = len(store.paths("seen"))
    monkeypatch.setattr(keyed, "_SHARD_BYTES", 10_000)
    store.tidy("seen")
    store.free()
    assert len(set(map(partition_value, store.paths("seen")))) > 4 * n_shards
    assert (
        stored_rows(store.folder, "seen") == 50_000 and not spark.catalog.listTables()
    )
    assert collect_rows(
        store.unseen("seen", make_df(spark, "id int", [(7,), (-7,)]))
    ) == [(-7,)]

"""Skew handling splits hot keys without changing results."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crawlframe.operators import similarity
from crawlframe.operators.skew import (
    ChunkedWindow,
    RunningAggregate,
    skew_join,
    prefilter_by_keys,
)
from crawlframe.plans.state import CrawlState
from tests.helpers import assert_same_rows, make_df, physical_plan, collect_rows


def test_chunked_window_matches_native_window(spark, tiny_chunks):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", f"k{n % 40}"]),
            rng.randrange(3),
            n,
            rng.choice([None, n]),
        )
        for n in range(900)
    ]
    df = make_df(spark, "key string, ts int, id int, value int", rows)
    chunked_window = ChunkedWindow.of(df, ["key"], ["ts", "id"])
    aggregates = {
        "total": RunningAggregate("sum", "value"),
        "rest": RunningAggregate("sum", "value", backward=True, include_current=False),
        "peak": RunningAggregate("max", "value", include_current=False),
        "before": chunked_window.previous("value"),
        "after": chunked_window.following("value"),
    }
    over_clause = "OVER (PARTITION BY key ORDER BY ts, id"
    expected = df.selectExpr(
        "id",
        f"coalesce(sum(value) {over_clause}), 0)",
        f"coalesce(sum(value) {over_clause} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)",
        f"max(value) {over_clause} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lag(value) {over_clause})",
        f"lead(value) {over_clause})",
    )
    actual = chunked_window.with_running(**aggregates).rows.select(
        "id", "total", "rest", "peak", "before.value", "after.value"
    )
    assert_same_rows(actual, collect_rows(expected))


def test_hot_key_with_tied_timestamps_is_split_across_chunks(spark, tiny_chunks):
    df = spark.range(8000).selectExpr("'hot' AS key", "0 AS ts", "id")
    chunk_sizes = (
        ChunkedWindow.of(df, ["key"], ["ts", "id"]).chunked.groupBy("_chunk").count()
    )
    assert max(size for _, size in collect_rows(chunk_sizes)) < 2000


def test_of_stored_splits_only_hot_keys(spark, tiny_chunks):
    df = spark.range(8000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 1000)) AS key", "0 AS ts", "id"
    )
    chunked_window = ChunkedWindow.of_stored(df, ["key"], ["ts", "id"])
    chunk_sizes = chunked_window.chunked.groupBy("key", "_chunk").count()
    assert (
        chunked_window.n_rows == 8000
        and max(size for *_, size in collect_rows(chunk_sizes)) < 1000
    )
    assert chunked_window.chunked.where("key != 'hot' AND _chunk > 0").count() < 200
    expected = df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY ts, id)")
    assert_same_rows(
        chunked_window.with_running(total=RunningAggregate("sum", "id")).rows,
        collect_rows(expected),
    )
    assert ChunkedWindow.of_stored(df.limit(0), ["key"], ["ts", "id"]).rows.count() == 0


def test_skew_join_with_aggregate_triggers_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined = (
        skew_join(facts, facts.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(joined.collect()) == 40_001
    assert "skew=true" in physical_plan(joined)


def test_small_url_lookup_does_not_shuffle_large_visited_set(spark):
    state = CrawlState(spark)
    state.take_over(
        visited=spark.range(500_000).selectExpr(
            "if(id = 7, '7', md5(string(id))) AS url", "0 AS depth"
        )
    )
    unseen_urls = state.unseen(
        "visited", make_df(spark, "url string", [("7",), ("new",), ("new",)]).distinct()
    )
    assert unseen_urls.collect() == [("new",)]
    visited_plan = (
        physical_plan(unseen_urls).partition("Initial Plan")[0].partition("Scan")[2]
    )
    url_attribute = re.search(r"FileScan parquet \S*\[(url#\d+)", visited_plan)[1]
    assert (
        f"Exchange hashpartitioning({url_attribute}," not in visited_plan
        and "In(key_cell" in visited_plan
    )


def test_similar_sets_match_brute_force(spark, tiny_chunks, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_SETS", 7)
    rng = random.Random(0)
    sets = {
        name: {0, *rng.sample(range(25), rng.randrange(1, 14))} for name in range(120)
    }
    members = make_df(
        spark,
        "name int, element int",
        [(name, e) for name, elements in sets.items() for e in elements],
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    for threshold, min_shared in [(0.25, 3), (0.7, 1)]:
        expected = [
            (a, b, n, n / union)
            for a, b, n, union in pairs
            if n >= min_shared and n / union >= threshold
        ]
        assert expected
        assert_same_rows(
            similarity.find_similar_sets(members, threshold, min_shared), expected
        )


def test_elements_shared_by_all_sets_do_not_cause_join_explosion(spark):
    # A self-join on the two elements shared by every set would produce over a billion rows.
    elements_expr = "explode(array(-1, -2, id DIV 2)) AS element"
    members = spark.range(50_000).selectExpr("id AS name", elements_expr)
    assert similarity.find_similar_sets(members, 0.25, min_shared=3).count() == 25_000


def test_minhash_yields_few_candidates_for_sets_of_frequent_elements(spark):
    rng = random.Random(0)
    sets = [rng.sample(range(200), 20) for _ in range(4000)]
    sets += [
        [*original[:17], *range(200 + 3 * i, 203 + 3 * i)]
        for i, original in enumerate(sets[:100])
    ]
    members = make_df(
        spark,
        "name int, element int",
        [(name, e) for name, elements in enumerate(sets) for e in elements],
    )
    assert similarity.find_minhash_candidates(
        members.withColumn("size", lit(20)), Fraction(7, 10), 0.999
    ).count() < len(sets)
    similar_pairs = set(collect_rows(similarity.find_similar_sets_approx(members, 0.7)))
    assert len(similar_pairs) >= 98 and similar_pairs <= {
        (i, 4000 + i, 17, 17 / 23) for i in range(100)
    }


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(600_000).selectExpr("string(id) AS key", "id % 3 = 0 AS is_wanted")
    counts = dict(
        collect_rows(
            prefilter_by_keys(df, df.where("is_wanted"), "key")
            .groupBy("is_wanted")
            .count()
        )
    )
    assert counts[True] == 200_000 and counts.get(False, 0) < 1000

"""Tests for saved models, and for sketches on inputs large enough to produce approximate results."""

from pyspark.ml import PipelineModel

from crawlframe.models import soft_404
from crawlframe.models.fetches import DURATION, FAILURE, FetchModel
from crawlframe.reports import sketches
from tests.helpers import make_df, collect_rows


def test_saved_fetch_models_score_unseen_and_null_rows(spark, tmp_path):
    events = [("bad", "http://bad/x", n % 10 == 0, 3000) for n in range(100)]
    events += [("good", "http://good/x", n % 10 != 0, 30) for n in range(100)]
    train_df = make_df(
        spark, "host string, url string, ok boolean, duration_ms bigint", events
    )
    test_df = make_df(
        spark,
        "host string, url string",
        [("bad", "http://bad/x/1"), ("good", "http://good/x"), (None, None)],
    )
    predictions = {}
    for name, target in {"failure": FAILURE, "duration": DURATION}.items():
        FetchModel.train(train_df, target, str(tmp_path / name))
        predictions[name] = dict(
            collect_rows(
                FetchModel.load(spark, target, str(tmp_path / name))
                .predict(test_df)
                .drop("url")
            )
        )
    assert (
        predictions["failure"]["good"]
        < 0.15
        < predictions["failure"][None]
        < 0.85
        < predictions["failure"]["bad"]
    )
    assert (
        predictions["duration"]["good"]
        < 35
        < predictions["duration"][None]
        < 2700
        < predictions["duration"]["bad"]
    )


def test_training_converges_for_large_effects(spark):
    train_df = spark.range(100_000).selectExpr(
        "if(id < 300, 'dead', 'fine') AS host", "'/' AS url", "id >= 400 AS ok"
    )
    predictions = dict(
        collect_rows(
            FetchModel.train(train_df, FAILURE)
            .predict(train_df.select("host", "url").distinct())
            .drop("url")
        )
    )
    assert predictions["dead"] > 0.95 and predictions["fine"] < 0.002


def test_saved_soft_404_model_scores_arbitrary_bodies(spark, tmp_path):
    # Synthetic training pages.
    examples = [(f"<p>sorry, page {n} not found".encode(), True) for n in range(20)]
    examples += [
        (f"<p>recipe {n} for soup <a href=/>home</a>".encode(), False)
        for n in range(20)
    ]
    soft_404.train(
        soft_404.with_terms(make_df(spark, "body binary, label boolean", examples)),
        str(tmp_path / "model"),
    )
    test_df = make_df(
        spark,
        "n int, body binary",
        enumerate([b"<h1>Not Found", b"soup <a href=x>home</a>", b"", b"\xff\0"]),
    )
    scores = dict(
        collect_rows(
            soft_404.score(
                soft_404.with_terms(test_df),
                PipelineModel.load(str(tmp_path / "model")),
            )
        )
    )
    assert scores[0] > 0.5 > scores[1] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_top_targets_with_far_more_urls_than_counters(spark):
    n_rows, n_counters = 200_000, 200
    url_expr = "string(if(id % 2 = 0, -id - 1, floor(1000 / (1 + pmod(xxhash64(id), 1000))))) AS url"
    candidates = spark.range(0, n_rows, 1, 3).selectExpr(url_expr)
    exact_counts = dict(collect_rows(candidates.groupBy("url").count()))
    top_targets = {
        url: estimate
        for url, _, estimate in collect_rows(
            sketches.estimate_top_targets(candidates, 100, n_counters)
        )
    }
    assert len(top_targets) == 100
    assert all(
        0 <= exact_counts[url] - estimate <= n_rows / n_counters
        for url, estimate in top_targets.items()
    )
    assert {url for url, n in exact_counts.items() if n > n_rows / n_counters} <= set(
        top_targets
    )


def test_daily_sketches_are_size_bounded_and_mergeable(spark):
    candidates = spark.range(600_000).selectExpr(
        "concat('http://a.test/', id % 400000) AS url",
        "timestamp_seconds(id DIV 300000 * 86400) AS found_at",
    )
    daily_sketches = sketches.build_daily_url_sketches(candidates)
    assert all(
        size < 17_000
        for size, in collect_rows(daily_sketches.selectExpr("length(sketch)"))
    )
    estimates = dict(
        collect_rows(sketches.estimate_distinct_urls(daily_sketches).drop("host"))
    )
    exact_counts = {"1970-01-01": 300_000, "1970-01-02": 300_000, "all": 400_000}
    assert all(
        abs(estimates[period] / n - 1) < 0.03 for period, n in exact_counts.items()
    )

"""Jobs that train models and score held-out data."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.models import soft_404
from crawlframe.models.fetches import DURATION, FAILURE, FetchModel, split_by_time
from crawlframe.reports.metrics import deduplicate_events
from crawlframe.sources.scratch import materialize
from crawlframe.sources.tables import read_for_parsing, read_table


def predict_fetch_failure(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save a fetch failure classifier, then score the last 24 hours of the log."""
    crawl_log = read_table(spark, data_dir, "crawl_log")
    train_events, test_events = split_by_time(
        deduplicate_events(crawl_log, "op = 'fetch'", "ts", "host", "url", "ok")
    )
    predictions = FetchModel.train(train_events, FAILURE, folder).predict(
        test_events, "p_fail"
    )
    return predictions.selectExpr("event_id", "NOT ok AS failed", "p_fail")


def predict_fetch_duration(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save a duration model for successful fetches, then score the last 24 hours of the log."""
    crawl_log = read_table(spark, data_dir, "crawl_log")
    successful_fetches = deduplicate_events(
        crawl_log,
        "op = 'fetch' AND ok AND duration_ms >= 0",
        "ts",
        "host",
        "url",
        "duration_ms",
    )
    train_events, test_events = split_by_time(successful_fetches)
    predictions = FetchModel.train(train_events, DURATION, folder).predict(
        test_events, "predicted_ms"
    )
    return predictions.select("event_id", "duration_ms", "predicted_ms")


def detect_soft_404(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save a classifier for soft 404s (error pages served with status 200), then score every capture."""
    tokenized_pages = soft_404.with_terms(
        read_for_parsing(spark, data_dir, "page_store").select("put_id", "url", "body")
    )
    pages = materialize(
        soft_404.split_by_url(
            tokenized_pages, read_table(spark, data_dir, "page_labels")
        ).drop("url")
    )
    return soft_404.score(
        pages, soft_404.train(pages.where("subset = 'train'"), folder)
    )

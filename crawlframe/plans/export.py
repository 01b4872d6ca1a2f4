"""Export crawl results as input tables for the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    timestamp_millis,
)

from crawlframe.operators.backlog import DownloadStore
from crawlframe.operators.pages import with_targets
from crawlframe.operators.skew import skew_join
from crawlframe.plans.robots_cache import ROBOTS_BATCH, read_robots_downloads
from crawlframe.plans.state import CrawlState
from crawlframe.sources.tables import SCHEMAS, conform_to_schema
from crawlframe.streaming.crawl import StreamingCrawl


def export_tables(spark: SparkSession, state_folder: str, data_dir: str) -> list[str]:
    """Write the tables that can be derived from a batch or streaming crawl to `data_dir`, and return their names.

    `responses` and `robots_files` contain downloaded data, so they are empty after a replay.
    """
    state = CrawlState(spark, state_folder)
    streaming_crawl = StreamingCrawl(spark, state_folder)
    crawl = streaming_crawl if streaming_crawl.fetcher.version() else state
    visited_df = crawl.read("visited" if crawl is state else "outcomes")
    pages_df = crawl.read("pages")
    links_df = with_targets(pages_df).selectExpr(
        "url AS parent_url", "saved_at AS found_at", "explode(targets) AS url"
    )
    tables = {
        "start_urls": visited_df.where("depth = 0").selectExpr("url AS urls"),
        "visited": visited_df,
        "candidates": skew_join(
            links_df,
            visited_df.selectExpr("url AS parent_url", "depth + 1 AS depth"),
            "parent_url",
        ),
        "robots_files": read_robots_downloads(state.downloads()),
        "responses": _get_latest_batch_attempts(state.downloads()),
        "page_store": pages_df,
        "crawl_log": crawl.read("crawl_log"),
        "queue_events": crawl.read("queue_events"),
    }
    for name, df in tables.items():
        first_column = SCHEMAS[name].split()[0]
        if first_column.endswith("_id") and first_column != "event_id":
            df = df.withColumn(first_column, monotonically_increasing_id())
        conform_to_schema(df, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return list(tables)


def _get_latest_batch_attempts(downloads: DownloadStore) -> DataFrame:
    """Return each URL's attempts from the latest batch that requested it, so a replay supersedes the failure."""
    attempts_df = downloads.attempts().where(col("batch") != ROBOTS_BATCH)
    latest_batches_df = attempts_df.groupBy("url").agg(
        max_by("batch", "start_ms").alias("batch")
    )
    return attempts_df.join(latest_batches_df, ["url", "batch"]).withColumn(
        "started_at", timestamp_millis("start_ms")
    )

"""Deduplicate candidate URLs and admit them to the fetch queue. URLs are compared by exact string match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from crawlframe.operators.skew import skew_join


def parse_seed_urls(seed_lists: DataFrame) -> DataFrame:
    """Split comma-separated `urls` into non-empty seeds at depth 0, without normalizing. Supports streaming input."""
    return seed_lists.selectExpr(
        "explode(split(urls, ',')) AS url", "0 AS depth"
    ).where("url != ''")


def deduplicate_by_min_depth(offers: DataFrame) -> DataFrame:
    """Deduplicate by `url`, keeping the minimum `depth`."""
    return offers.groupBy("url").agg(F.min("depth").alias("depth"))


def get_first_candidates(offers: DataFrame) -> DataFrame:
    """Return the lowest `candidate_id` and its `depth` for each non-empty `url`."""
    aggs = F.min("candidate_id").alias("candidate_id"), min_by(
        "depth", "candidate_id"
    ).alias("depth")
    return offers.where("url != ''").groupBy("url").agg(*aggs)


def unseen(offers: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the rows whose `url` is not in `visited`. `offers` must already be deduplicated by URL."""
    return offers.join(visited.select("url"), "url", "left_anti")


def admit_urls(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Return one row per unvisited URL, with its minimum depth, earliest discovery time and candidate count."""
    unique_candidates = (
        candidates.where("url != ''")
        .groupBy("url")
        .agg(
            expr("min(depth) AS depth"),
            expr("min(found_at) AS first_found_at"),
            expr("count(DISTINCT candidate_id) AS n_offers"),
        )
    )
    return unseen(unique_candidates, visited)


def next_batch(
    frontier: DataFrame, crawl_log: DataFrame, batch_size: int = 500
) -> DataFrame:
    """Return the first `batch_size` queue items whose URL has no log event since they were enqueued."""
    latest_events = (
        crawl_log.where("url IS NOT NULL")
        .groupBy("url")
        .agg(F.max("ts").alias("last_event_at"))
    )
    pending = skew_join(frontier, latest_events, "url", "left").where(
        "last_event_at IS NULL OR last_event_at < enqueued_at"
    )
    batch = pending.orderBy("item_id").limit(batch_size)
    return batch.selectExpr(
        "item_id", "row_number() OVER (ORDER BY item_id) AS batch_pos", "url", "depth"
    )

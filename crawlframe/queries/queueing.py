"""Queries for the URL queue: admission, robots.txt, crawl delays and fetch attempts."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import (
    addresses,
    attempts,
    frontier,
    politeness,
    robots,
    seen_filter,
)
from crawlframe.plans.fifo import FifoFrontier, replay_candidates
from crawlframe.queries.inputs import policies
from crawlframe.sources.scratch import write_table
from crawlframe.sources.tables import read_table, read_tables


def validate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate URL can be parsed, and extract its scheme and host."""
    return addresses.validate_urls(read_table(spark, data_dir, "candidates"))


def scope_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each discovered link is in scope for same-host and cross-domain crawls."""
    discovered = read_table(spark, data_dir, "candidates").where(
        "parent_url IS NOT NULL"
    )
    links = discovered.select("candidate_id", "parent_url", "url").distinct()
    return addresses.scope_links(links).drop("parent_url", "url")


def storage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage key of each candidate URL and report key collisions."""
    return addresses.storage_keys(read_table(spark, data_dir, "candidates"))


def admit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candidate URLs against each other and the visited set."""
    return frontier.admit_urls(*read_tables(spark, data_dir, "candidates", "visited"))


def approx_seen_filter(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the visited set and probe it with the candidate URLs."""
    visited, candidates = read_tables(spark, data_dir, "visited", "candidates")
    bloom_filter = write_table(seen_filter.build_seen_filter(visited), folder)
    return seen_filter.probe_seen_filter(
        candidates.where("url != ''").select("url").distinct(), bloom_filter
    )


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 500 unprocessed items from the fetch queue in FIFO order."""
    return frontier.next_batch(*read_tables(spark, data_dir, "frontier", "crawl_log"))


def run_frontier(
    spark: SparkSession, data_dir: str, folder: str | None = None, pop_size: int = 500
) -> DataFrame:
    """Run the frontier as a persistent FIFO queue: push each six-hour window of candidates, then pop a batch."""
    queue = FifoFrontier(spark, folder)
    queue.take_over(*read_tables(spark, data_dir, "frontier", "visited"))
    replay_candidates(
        queue,
        read_table(spark, data_dir, "candidates"),
        period_s=6 * 3600,
        pop_size=pop_size,
    )
    return queue.entries()


def robots_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the robots.txt URLs that the queue needs and that have never been requested."""
    return robots.robots_targets(
        *read_tables(spark, data_dir, "frontier", "robots_files")
    )


def robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded robots.txt files into directives per host and user agent."""
    return robots.robots_rules(read_table(spark, data_dir, "robots_files"))


def robots_policy(
    spark: SparkSession, data_dir: str, user_agent: str = robots.USER_AGENT
) -> DataFrame:
    """Select the group of directives that applies to the user agent on each host."""
    return robots.robots_policy(read_table(spark, data_dir, "robots_files"), user_agent)


def robots_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether robots.txt allows each valid queued URL, with the line of the matching rule."""
    checked = robots.apply_robots(
        read_table(spark, data_dir, "frontier"), policies(spark, data_dir)
    )
    return checked.where("host IS NOT NULL").select(
        "item_id", "url", "host", "allowed", "rule_line"
    )


def host_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queued host's crawl delay and the minimum time to drain its backlog."""
    return politeness.host_delays(
        read_table(spark, data_dir, "frontier"), policies(spark, data_dir)
    )


def politeness_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each allowed queue item the earliest start time that respects its host's crawl delay."""
    checked = robots.apply_robots(
        read_table(spark, data_dir, "frontier"), policies(spark, data_dir)
    )
    order_cols = ["enqueued_at", "depth", "url", "item_id"]
    slots = politeness.politeness_slots(
        checked.where("allowed"), "enqueued_at", order_cols
    )
    return slots.select("item_id", "host", "delay_ms", "slot", "start_at")


def fetch_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch queued URLs from captured responses instead of the network."""
    return attempts.fetch_archived(
        *read_tables(spark, data_dir, "frontier", "responses")
    )


def settle_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each URL's final captured attempt, allowing at most three attempts."""
    return attempts.settle_attempts(read_table(spark, data_dir, "responses"))


def retry_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backoff after each failed attempt and its running total per URL."""
    return attempts.retry_backoff(read_table(spark, data_dir, "responses"))

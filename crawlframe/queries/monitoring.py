"""Crawl health reports built from the event log, captured responses and queue events."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.queries.inputs import policies
from crawlframe.reports import costs, hosts, metrics, queues, sketches
from crawlframe.sources.tables import read_for_parsing, read_table, read_tables


def pages_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful responses per fetcher and hour, with a running total."""
    return metrics.pages_fetched(read_table(spark, data_dir, "crawl_log"))


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report final fetch failures by host, status and error type."""
    return metrics.fetch_errors(read_table(spark, data_dir, "crawl_log"))


def robots_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each host's queued URLs were blocked by robots.txt."""
    return metrics.robots_blocked(read_table(spark, data_dir, "crawl_log"))


def parse_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages parsed and links found per host and day."""
    return metrics.parse_yield(read_table(spark, data_dir, "crawl_log"))


def storage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed archive uploads and downloads per hour."""
    return metrics.storage_errors(read_table(spark, data_dir, "crawl_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative latency histograms per process for fetch, parse, upload and download operations."""
    return metrics.latency_histogram(read_table(spark, data_dir, "crawl_log"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per host and operation."""
    return sketches.estimate_latency_quantiles(read_table(spark, data_dir, "crawl_log"))


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report URL drop-off per host across the robots.txt check, fetch, store, load and parse stages."""
    return metrics.crawl_funnel(read_table(spark, data_dir, "crawl_log"))


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host outages (five or more consecutive fetch failures) and their recovery times."""
    return hosts.host_outages(read_table(spark, data_dir, "crawl_log"))


def politeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the log for compliance with each host's crawl delay across all fetchers."""
    return hosts.politeness_audit(
        read_table(spark, data_dir, "crawl_log"), policies(spark, data_dir)
    )


def robots_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived pages whose crawl permission differs between a host's first and latest robots.txt."""
    return hosts.robots_change_audit(
        *read_tables(spark, data_dir, "page_store", "robots_files")
    )


def retry_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of URLs recovered by retries and the retry cost, by initial failure type."""
    return costs.retry_payoff(read_table(spark, data_dir, "responses"))


def content_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each media type's storage usage and whether parsing it as HTML yields links."""
    return costs.content_type_audit(read_for_parsing(spark, data_dir, "responses"))


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each queue's depth at the end of every 5-second interval with activity."""
    return queues.queue_depth(read_table(spark, data_dir, "queue_events"))


def queue_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times per queue to help decide whether fetchers or parsers need scaling."""
    return queues.queue_wait_times(read_table(spark, data_dir, "queue_events"))

"""Queries that run the streaming services and monitors until all available input files are processed.

When rerun with the same `folder`, each query processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators.outcomes import OUTCOME_DETAILS
from crawlframe.queries.inputs import load_bucketed_web, policies
from crawlframe.sources.tables import read_table, stream_table
from crawlframe.streaming import gauges, monitors, services
from crawlframe.streaming.crawl import StreamingCrawl


def stream_admit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add each candidate URL to the fetch queue exactly once."""
    service = services.AdmitService(spark, folder)
    candidates = stream_table(spark, data_dir, "candidates")
    service.start(candidates, read_table(spark, data_dir, "visited")).awaitTermination()
    return service.read("queue")


def stream_politeness(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign start times to incoming queue items, enforcing each host's crawl delay across micro-batches."""
    service = services.PolitenessService(spark, folder)
    service.start(
        stream_table(spark, data_dir, "frontier"), policies(spark, data_dir)
    ).awaitTermination()
    return service.read("starts")


def stream_fetch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check each incoming queue item against robots.txt, then fetch, archive and hand it off for parsing."""
    service = services.FetchService(spark, folder)
    service.start(
        stream_table(spark, data_dir, "frontier"),
        load_bucketed_web(spark, data_dir, folder),
    ).awaitTermination()
    return service.read("outcomes").select("item_id", "url", "depth", *OUTCOME_DETAILS)


def stream_parse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the page for each incoming claim check and emit its same-host links at the next depth."""
    service = services.ParseService(spark, folder)
    archive = services.ArchiveService(spark, f"{service.folder}/archive")
    archive.start(stream_table(spark, data_dir, "page_store")).awaitTermination()
    service.start(
        stream_table(spark, data_dir, "claim_checks"), archive
    ).awaitTermination()
    return service.read("children")


def stream_crawl(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the fetcher and parser as separate services that consume each other's output, until both are idle."""
    seed_lists = stream_table(spark, data_dir, "start_urls")
    outcomes = StreamingCrawl(spark, folder).run_until_idle(
        seed_lists, load_bucketed_web(spark, data_dir, folder)
    )
    return outcomes.select("url", "depth", "outcome")


def stream_archive_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert incoming writes into the archive, keeping the latest per key even if they arrive out of order."""
    service = services.ArchiveService(spark, folder)
    service.start(stream_table(spark, data_dir, "page_store")).awaitTermination()
    return service.listing().select(
        "store_key", "put_id", "url", "saved_at", "body_sha256", "n_writes"
    )


def stream_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain fetcher and parser counters per 5-second window."""
    return _catch_up_view(
        gauges.CrawlCounters(spark, folder), stream_table(spark, data_dir, "crawl_log")
    )


def stream_queue_depth(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain gauges for each queue's backlog and oldest pending entry."""
    return _catch_up_view(
        gauges.QueueGauges(spark, folder), stream_table(spark, data_dir, "queue_events")
    )


def stream_handoff_lag(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag the stored pages that no parser picks up within five minutes."""
    return _catch_up_view(
        monitors.HandoffLag(spark, folder), stream_table(spark, data_dir, "crawl_log")
    )


def stream_host_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize fetches per host, starting a new session after a gap of more than one minute."""
    return _catch_up_view(
        monitors.HostSessions(spark, folder), stream_table(spark, data_dir, "crawl_log")
    )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Raise an alert while half or more of a host's recent fetches fail."""
    return _catch_up_view(
        monitors.ErrorAlerts(spark, folder), stream_table(spark, data_dir, "crawl_log")
    )


def _catch_up_view(
    view: gauges.CrawlCounters | gauges.QueueGauges | monitors.Monitor,
    events: DataFrame,
) -> DataFrame:
    view.start(events).awaitTermination()
    return view.result()

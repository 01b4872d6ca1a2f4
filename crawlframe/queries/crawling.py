"""Jobs that run a full crawl or a single stage against captured responses."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import outcomes, recovery
from crawlframe.operators.custom_parser import Parser, title_and_quoted_hrefs
from crawlframe.operators.frontier import deduplicate_by_min_depth
from crawlframe.operators.outcomes import OUTCOME_DETAILS
from crawlframe.operators.robots import USER_AGENT, build_host_policies
from crawlframe.plans import crawl as waves
from crawlframe.plans import refresh, repair, stages
from crawlframe.plans.state import CrawlState
from crawlframe.queries.inputs import load_bucketed_web, load_captured_web
from crawlframe.reports.metrics import count_events
from crawlframe.sources.records import parse_dead_letters
from crawlframe.sources.scratch import write_table
from crawlframe.sources.tables import read_for_parsing, read_table, read_tables


def seed_frontier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enqueue seed URLs at depth 0, skipping those already visited."""
    state = CrawlState(spark, folder)
    state.take_over(visited=read_table(spark, data_dir, "visited"))
    return stages.seed(read_table(spark, data_dir, "start_urls"), state)


def merge_visited(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge candidate URLs into the stored visited set and return the updated set."""
    state = CrawlState(spark, folder)
    state.take_over(visited=read_table(spark, data_dir, "visited"))
    stages.merge_visited(read_table(spark, data_dir, "candidates"), state)
    return state.read("visited").selectExpr(
        "url", "depth", "origin != 'import' AS is_new"
    )


def fetch_stage(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    user_agent: str = USER_AGENT,
) -> DataFrame:
    """Run the fetch stage once: apply robots.txt rules, retry, archive pages and dead-letter failures."""
    state = CrawlState(spark, folder)
    stages.fetch(
        load_captured_web(spark, data_dir, user_agent),
        state,
        read_table(spark, data_dir, "frontier"),
    )
    return state.read("outcomes").select("url", "depth", "host", *OUTCOME_DETAILS)


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fetch stage and return each queued URL's outcome without modifying state."""
    return _dry_run(spark, data_dir).select("url", "depth", "host", *OUTCOME_DETAILS)


def page_manifest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a claim check (a page reference without the body) for each queued URL whose replayed fetch succeeds."""
    return write_table(outcomes.claim_checks(_dry_run(spark, data_dir)), folder).drop(
        "saved_at"
    )


def dead_letters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a dead letter with the failure reason for each queued URL that cannot be fetched."""
    return write_table(outcomes.dead_letters(_dry_run(spark, data_dir)), folder).select(
        "url", "depth", "reason"
    )


def discover_urls(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the pages referenced by claim checks and enqueue unvisited link targets on the same host."""
    return _discover(spark, data_dir, folder, cross_domain=False).select(
        "url", "depth", "parent_url"
    )


def discover_urls_cross_domain(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the pages referenced by claim checks and enqueue unvisited link targets on any host."""
    return _discover(spark, data_dir, folder, cross_domain=True).select(
        "url", "depth", "only_external"
    )


def crawl(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Crawl from the seed URLs, following same-host links until the frontier is empty."""
    return (
        _run_crawl(spark, data_dir, folder)
        .read("outcomes")
        .select("url", "depth", "outcome", "n_attempts")
    )


def crawl_cross_domain(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Crawl from the seed URLs, following links to any host until the frontier is empty."""
    return (
        _run_crawl(spark, data_dir, folder, cross_domain=True)
        .read("outcomes")
        .select("url", "host", "depth", "outcome")
    )


def crawl_with_parser(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    parser: Parser = title_and_quoted_hrefs,
) -> DataFrame:
    """Crawl the links found by a custom parser, storing its extracted text and recording parse errors."""
    state = _run_crawl(spark, data_dir, folder, parser=parser)
    parsed_pages = state.read("texts").selectExpr(
        "url", "false AS parse_failed", "text", "n_links"
    )
    parse_errors = state.read("parse_errors").selectExpr("url", "true AS parse_failed")
    fetch_outcomes = state.read("outcomes").select("url", "depth", "outcome")
    # Force a sort-merge join; otherwise Spark would broadcast all extracted text based on its compressed size.
    return fetch_outcomes.join(
        parsed_pages.unionByName(parse_errors, allowMissingColumns=True).hint("merge"),
        "url",
        "left",
    )


def record_crawl_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run a crawl and count the operations and queue events it logged."""
    state = _run_crawl(spark, data_dir, folder)
    return count_events(state.read("crawl_log"), state.read("queue_events"))


def refresh_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recrawl all archived pages: store changed pages, record removed pages and enqueue new links."""
    state = CrawlState(spark, folder)
    state.take_over(
        visited=read_table(spark, data_dir, "visited"),
        pages=read_table(spark, data_dir, "page_store"),
    )
    return refresh.refresh_archive(load_captured_web(spark, data_dir), state)


def crawl_resume(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resume a stopped crawl from its frontier, parser queue, visited set and archive, and run it to completion."""
    state = CrawlState(spark, folder)
    state.take_over(
        *read_tables(spark, data_dir, "visited", "frontier", "claim_checks")
    )
    archive = read_for_parsing(spark, data_dir, "page_store")
    fetch_outcomes = waves.resume(
        load_bucketed_web(spark, data_dir, folder), state, archive=archive
    )
    return fetch_outcomes.selectExpr(
        "url", "depth", "outcome", "origin = 'import' AS was_queued"
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dead letters in the queue dump by host and cause."""
    return recovery.dead_letter_triage(
        parse_dead_letters(read_for_parsing(spark, data_dir, "queue_dump"))
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Requeue dead-lettered URLs whose failures appear transient."""
    queue_dump, frontier, writes = read_tables(
        spark, data_dir, "queue_dump", "frontier", "page_store"
    )
    state = CrawlState(spark, folder)
    state.take_over(frontier=frontier, letters=parse_dead_letters(queue_dump))
    return repair.replay_dead_letters(state, writes)


def lost_url_recovery(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find URLs left unprocessed by a crash and requeue them for fetching or parsing."""
    visited, frontier, writes, claims, queue_dump, robots_files, crawl_log = (
        read_tables(
            spark,
            data_dir,
            "visited",
            "frontier",
            "page_store",
            "claim_checks",
            "queue_dump",
            "robots_files",
            "crawl_log",
        )
    )
    return repair.requeue_lost(
        recovery.find_unfetched_urls(
            visited,
            frontier,
            writes,
            parse_dead_letters(queue_dump),
            build_host_policies(robots_files),
        ),
        recovery.find_unparsed_pages(visited, writes, claims, crawl_log),
        CrawlState(spark, folder),
    )


def _dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    queue = deduplicate_by_min_depth(read_table(spark, data_dir, "frontier"))
    return load_captured_web(spark, data_dir).visit(queue, "dry-run", bodies=False)


def _discover(
    spark: SparkSession, data_dir: str, folder: str | None, cross_domain: bool
) -> DataFrame:
    state = CrawlState(spark, folder)
    state.take_over(visited=read_table(spark, data_dir, "visited"))
    claims = read_table(spark, data_dir, "claim_checks")
    return stages.parse(
        state, cross_domain, claims, read_for_parsing(spark, data_dir, "page_store")
    )


def _run_crawl(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    cross_domain: bool = False,
    parser: Parser | None = None,
) -> CrawlState:
    seed_lists = read_table(spark, data_dir, "start_urls")
    state = CrawlState(spark, folder)
    waves.crawl(
        seed_lists,
        load_bucketed_web(spark, data_dir, folder),
        state,
        cross_domain,
        parser=parser,
    )
    return state

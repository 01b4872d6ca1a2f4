"""Crawl stages as batch jobs. Each stage updates the state atomically and is safe to rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit

from crawlframe.operators import discovery, events
from crawlframe.operators.custom_parser import Parser
from crawlframe.operators.frontier import (
    parse_seed_urls,
    deduplicate_by_min_depth,
    unseen,
)
from crawlframe.operators.outcomes import build_fetch_tables
from crawlframe.operators.politeness import politeness_slots
from crawlframe.operators.uploads import save_pages
from crawlframe.plans.state import CrawlState, union_tables
from crawlframe.plans.web import Web
from crawlframe.sources.objects import ObjectStore
from crawlframe.sources.scratch import materialize


def seed(seed_lists: DataFrame, state: CrawlState) -> DataFrame:
    """Enqueue unvisited seed URLs. Returns `(url, depth, times_listed, admitted)`."""
    seed_counts = (
        parse_seed_urls(seed_lists)
        .groupBy("url", "depth")
        .agg(count("*").alias("times_listed"))
    )
    seed_counts, visited = state.join_sides("visited", seed_counts)
    visited_flags = visited.selectExpr("url", "false AS admitted")
    seeds = materialize(
        seed_counts.join(visited_flags, "url", "left").fillna({"admitted": True})
    )
    state.enqueue(seeds.where("admitted"), "seed")
    return seeds


def merge_visited(candidates: DataFrame, state: CrawlState) -> None:
    """Mark candidate URLs as visited without enqueuing them. Existing rows are never updated."""
    new_urls = state.unseen(
        "visited", deduplicate_by_min_depth(candidates.where("url != ''"))
    )
    state.commit(append={"visited": new_urls.withColumn("origin", lit("link"))})
    state.tidy("visited")
    state.free()


def fetch(
    web: Web,
    state: CrawlState,
    queue: DataFrame | None = None,
    object_store: ObjectStore | None = None,
) -> None:
    """Validate, check robots.txt, schedule and fetch URLs; store pages, claim checks, dead letters and counts.

    By default, drains the state's frontier. If a `queue` of `(url, depth)` with an optional `item_id` is provided,
    processes that instead and skips URLs that already have an outcome. With an `object_store`, a page counts as
    stored only after its upload succeeds.
    """
    pending_urls = state.read("frontier")
    if queue is not None:
        min_exprs = (
            F.min(name).alias(name)
            for name in ("depth", "item_id")
            if name in queue.columns
        )
        pending_urls = unseen(
            queue.groupBy("url").agg(*min_exprs), state.read("outcomes")
        ).withColumn("origin", lit("import"))
    checked_urls = materialize(web.gate(pending_urls))
    allowed_urls = checked_urls.where("allowed").withColumn(
        "ready_at", current_timestamp()
    )
    extra_tables = {
        "schedule": politeness_slots(allowed_urls, "ready_at", ["depth", "url"])
    }
    if queue is None:
        fetch_results = web.work_off(checked_urls, state.next_wave(), max_passes=None)
    else:
        fetch_results = web.visit(
            checked_urls, f"after-{state.last_written('outcomes')}"
        )
    fetch_results, page_ms = events.materialize_timed(
        save_pages(fetch_results, object_store)
    )
    fetch_tables = build_fetch_tables(fetch_results)
    extra_tables["parser_queue"] = fetch_tables["claim_checks"]
    if queue is not None:
        extra_tables["visited"] = state.unseen("visited", checked_urls)
        extra_tables["queue_events"] = events.build_push_events(
            fetch_results, "frontier", "finished_at"
        )
    state.commit(
        append=union_tables(
            fetch_tables,
            events.build_fetch_events(fetch_results, page_ms),
            extra_tables,
        ),
        clear=["frontier"] if queue is None else [],
        notes={"n_waves": state.note("n_waves") + (queue is None)},
    )
    state.free()


def parse(
    state: CrawlState,
    cross_domain: bool = False,
    claims: DataFrame | None = None,
    archive: DataFrame | None = None,
    parser: Parser | None = None,
) -> DataFrame:
    """Parse the pages referenced by claim checks, then enqueue and return their unvisited link targets.

    By default, drains the state's parser queue and looks up stored pages by URL. If `claims` is provided, it is used
    instead of that queue and each claim is parsed only once. If `archive` is provided, pages are read from it by
    `store_key`. With a custom `parser`, the crawl follows the links it extracts, writes its text to `texts` and
    records its failures in `parse_errors`.
    """
    pending_claims = state.read("parser_queue")
    if claims is not None:
        pending_claims = (
            claims.distinct()
            .selectExpr("*", "xxhash64(*) AS claim_hash")
            .join(state.read("parsed_claims"), ["url", "claim_hash"], "left_anti")
            .withColumnRenamed("enqueued_at", "saved_at")
            .unionByName(pending_claims.limit(0), allowMissingColumns=True)
        )
    writes, join_key = (
        (state.read("pages"), "url") if archive is None else (archive, "store_key")
    )
    parsed_pages, page_ms = events.materialize_timed(
        discovery.parse_claims(pending_claims, writes, cross_domain, join_key, parser)
    )
    discovered_urls = materialize(
        state.unseen("visited", discovery.get_link_candidates(parsed_pages))
    )
    extra_tables = {"download_errors": discovery.download_errors(parsed_pages)}
    if claims is not None:
        extra_tables |= {
            "parsed_claims": parsed_pages,
            "queue_events": events.build_push_events(parsed_pages, "parser_queue"),
        }
    output_tables = union_tables(
        discovery.build_parse_tables(parsed_pages),
        events.build_parse_events(parsed_pages, page_ms),
        extra_tables,
    )
    state.enqueue(
        discovered_urls,
        "link",
        also=output_tables,
        clear=["parser_queue"] if claims is None else [],
    )
    return discovered_urls

"""Run a complete breadth-first crawl as a loop of atomically committed waves over the persisted queue.

Per-wave tables use sort-merge joins, because broadcasts would accumulate on the driver across waves.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from crawlframe.functions import urls
from crawlframe.operators import discovery, events
from crawlframe.operators.custom_parser import Parser
from crawlframe.operators.downloader import ClientConfig
from crawlframe.operators.frontier import deduplicate_by_min_depth, unseen
from crawlframe.operators.outcomes import build_fetch_tables
from crawlframe.operators.skew import skew_join
from crawlframe.operators.uploads import save_pages
from crawlframe.plans import stages
from crawlframe.plans.state import CrawlState, union_tables
from crawlframe.plans.web import LiveWeb, Web
from crawlframe.sources.objects import ObjectStore
from crawlframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)


def crawl(
    start_lists: DataFrame,
    web: Web,
    state: CrawlState,
    cross_domain: bool = False,
    max_waves: int | None = None,
    parser: Parser | None = None,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Visit each URL reachable from the start lists once, and return the outcomes.

    `depth` is the minimum number of links from a start URL. Calling again resumes a crawl that crashed or was paused
    by `max_waves`. With a `parser`, the links it extracts are followed and its texts are stored. With an
    `object_store`, pages are also uploaded there; a page whose upload fails is dead-lettered and its links are skipped.
    """
    stages.seed(start_lists, state)
    return resume(
        web, state, cross_domain, max_waves, parser=parser, object_store=object_store
    )


def crawl_live(
    start_lists: DataFrame,
    client: ClientConfig,
    folder: str | None = None,
    cross_domain: bool = False,
    max_waves: int | None = None,
    parser: Parser | None = None,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Run `crawl` against live hosts, persisting the state and all downloads in `folder`.

    Each wave runs one client pass. URLs that a slow host has not served by then stay in the backlog, which waves
    neither rewrite nor wait for. `depth` is therefore the shortest path through the pages fetched when a URL was found.
    """
    state = CrawlState(start_lists.sparkSession, folder)
    return crawl(
        start_lists,
        LiveWeb(client, state.downloads()),
        state,
        cross_domain,
        max_waves,
        parser,
        object_store,
    )


def resume(
    web: Web,
    state: CrawlState,
    cross_domain: bool = False,
    max_waves: int | None = None,
    archive: DataFrame | None = None,
    parser: Parser | None = None,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Drain the frontier and parser queues until no new URLs are found, and return all outcomes.

    Pending claim checks are parsed first, using `archive` if their pages were stored elsewhere. Each wave
    fetches and parses only its own URLs, and commits all of their results.

    In a replay, each wave is committed while the next is being fetched. Requests to live hosts wait for the commit
    to finish, so that no request is repeated after a crash.
    """
    if not state.is_empty("parser_queue"):
        stages.parse(state, cross_domain, archive=archive, parser=parser)
    n_waves = 0
    depths_final = web.is_paced
    frontier = state.read("frontier")
    has_work = not state.is_empty("frontier") or web.owes_outcomes(state.next_wave())
    with ThreadPoolExecutor(1) as pool:
        commit_future, commit_wave = pool.submit(
            lambda: None
        ), inheritable_thread_target(state.spark)(_commit_wave)
        while has_work and n_waves != max_waves:
            queue_df = frontier.drop("admitted_at")
            depths_final = depths_final or _has_adjacent_depths(queue_df)
            if web.is_paced:
                commit_future.result()
            with scratch_scope(state.spark):
                ready_df = (
                    queue_df
                    if depths_final
                    else _select_ready_urls(queue_df, cross_domain)
                )
                visits = save_pages(
                    web.work_off(ready_df, state.next_wave(), max_passes=1),
                    object_store,
                )
                visits = discovery.parse_pages(visits, cross_domain, parser)
                visits, page_ms = events.materialize_timed(visits, lasting=True)
                commit_future.result()
                next_frontier = _build_next_frontier(
                    visits,
                    None if depths_final else unseen(queue_df, visits.hint("merge")),
                    state,
                )
                next_frontier, metrics = materialize_with_metrics(
                    next_frontier, lasting=True, n_urls="count(*)"
                )
            release(frontier)
            frontier, has_work, n_waves = (
                next_frontier,
                metrics["n_urls"] or web.owes_outcomes(),
                n_waves + 1,
            )
            commit_future = pool.submit(commit_wave, state, visits, page_ms, frontier)
        commit_future.result()
    return state.read("outcomes")


def _has_adjacent_depths(queue_df: DataFrame) -> bool:
    """Return whether depths differ by at most one. If so, no depth can decrease in this or any later wave."""
    return queue_df.selectExpr("max(depth) <= min(depth) + 1L").first()[0]


def _select_ready_urls(queue_df: DataFrame, cross_domain: bool) -> DataFrame:
    """Select the URLs whose depth is final from a mixed-depth queue, such as that of an imported crawl.

    A discovered URL is deferred while a queued page that could link to it is more than one level shallower.
    """
    scoped_df = queue_df.withColumn(
        "scope", lit("") if cross_domain else coalesce(urls.host("url"), lit(""))
    )
    min_depths_df = (
        scoped_df.groupBy("scope").agg(F.min("depth").alias("floor")).hint("merge")
    )
    is_ready = "NOT (origin = 'link' AND depth > floor + 1L) <=> true"
    return materialize(
        skew_join(scoped_df, min_depths_df, "scope")
        .where(is_ready)
        .select(queue_df.columns)
    )


def _build_next_frontier(
    visits: DataFrame, deferred_df: DataFrame | None, state: CrawlState
) -> DataFrame:
    """Combine a wave's newly discovered URLs, with `admitted_at` set, and the URLs it deferred."""
    candidates_df = deduplicate_by_min_depth(
        visits.where("outcome = 'fetched'").selectExpr(
            "explode(targets) AS url", "depth + 1 AS depth"
        )
    )
    new_urls_df = state.unseen("visited", candidates_df).selectExpr(
        "url", "depth", "'link' AS origin", "now() AS admitted_at"
    )
    if deferred_df is None:
        return new_urls_df
    deferred_df = deferred_df.join(
        candidates_df.withColumnRenamed("depth", "offered").hint("merge"), "url", "left"
    )
    return new_urls_df.union(
        deferred_df.selectExpr(
            "url", "least(depth, offered) AS depth", "origin", "NULL AS admitted_at"
        )
    )


def _commit_wave(
    state: CrawlState, visits: DataFrame, page_ms: int, frontier: DataFrame
) -> None:
    """Commit a wave's records together with the next `frontier`, then release its `visits`."""
    parsed_df = visits.where("outcome = 'fetched'").withColumnRenamed(
        "finished_at", "saved_at"
    )
    new_urls_df = frontier.where("admitted_at IS NOT NULL")
    tables = union_tables(
        build_fetch_tables(visits),
        events.build_fetch_events(visits, page_ms),
        discovery.build_parse_tables(parsed_df),
        events.build_parse_events(parsed_df, page_ms),
        {
            "visited": new_urls_df,
            "queue_events": events.build_push_events(
                new_urls_df, "frontier", "admitted_at"
            ),
        },
    )
    state.commit(
        append=tables,
        replace={"frontier": frontier},
        notes={"n_waves": state.note("n_waves") + 1},
    )
    release(visits)
    state.tidy("visited")
    state.free()

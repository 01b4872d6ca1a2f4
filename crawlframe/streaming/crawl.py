"""Run a crawl as two streaming services connected by persistent queues.

    seed lists -> Fetcher -> claim_checks -> Parser -> offers -> Fetcher ...

Each service writes only to its own subfolder and reads the other's, so they can run, scale and restart as
separate applications. The queues hold pointers; bodies stay in the fetcher's `pages` table. Each service commits
its read offset atomically with its output, so queue entries are consumed exactly once.
"""

import time
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlframe.operators import discovery, events
from crawlframe.operators.custom_parser import Parser
from crawlframe.operators.frontier import parse_seed_urls, deduplicate_by_min_depth
from crawlframe.operators.outcomes import build_fetch_tables
from crawlframe.operators.uploads import save_pages
from crawlframe.plans.state import OUTCOME_SCHEMA, TABLE_SCHEMAS, union_tables
from crawlframe.plans.web import Web
from crawlframe.sources.keyed import KeyedStore
from crawlframe.sources.objects import ObjectStore
from crawlframe.sources.scratch import materialize_with_metrics, new_scratch_path
from crawlframe.sources.store import Store
from crawlframe.streaming.handoff import publish_signal, stream_signals
from crawlframe.streaming.runner import start_foreach_batch_query
from crawlframe.streaming.services import FETCH_TABLES, PARSE_TABLES

_EVENT_TABLES = {name: TABLE_SCHEMAS[name] for name in ("crawl_log", "queue_events")}
_FETCHER_TABLES = {
    "seen": "url string",
    "outcomes": OUTCOME_SCHEMA,
    **FETCH_TABLES,
    **_EVENT_TABLES,
}
_PARSER_TABLES = {"offers": "url string, depth int", **PARSE_TABLES, **_EVENT_TABLES}

_POLL_INTERVAL = "100 milliseconds"


class StreamingCrawl:
    """The fetcher and parser services and their stores. The fetcher's `outcomes` has one row per admitted URL."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        folder = folder or new_scratch_path(spark)
        self.fetcher = KeyedStore(
            spark, f"{folder}/fetcher", _FETCHER_TABLES, {"seen": "url"}
        )
        self.parser = Store(spark, f"{folder}/parser", _PARSER_TABLES)

    def read(self, table: str) -> DataFrame:
        """Return the union of a table's rows across both services' stores."""
        stores = [(self.fetcher, _FETCHER_TABLES), (self.parser, _PARSER_TABLES)]
        return reduce(
            DataFrame.union,
            [store.read(table) for store, tables in stores if table in tables],
        )

    def start_fetcher(
        self,
        seed_lists: DataFrame,
        web: Web,
        trigger_interval: str | None = None,
        object_store: ObjectStore | None = None,
    ) -> StreamingQuery:
        """Start fetching unseen URLs from the seed stream and the parser, saving pages to `object_store` if given.

        In a live crawl with a trigger interval, each micro-batch runs one pass of the client. URLs still pending
        on slow hosts carry over to later micro-batches, alongside new URLs from other hosts.
        """

        def fetch_batch(batch_df: DataFrame, label: str) -> None:
            end_version, tables = self.parser.version(), {}
            candidates = self.parser.read(
                "offers", end_version, since=self.fetcher.note("offers_read")
            )
            candidates = deduplicate_by_min_depth(
                candidates.union(
                    batch_df.where("url IS NOT NULL").select("url", "depth")
                )
            )
            new_urls, metrics = materialize_with_metrics(
                self.fetcher.unseen("seen", candidates), n_urls="count(*)"
            )
            if metrics["n_urls"] or web.owes_outcomes(label):
                push_events = events.build_push_events(
                    new_urls, "frontier", f"timestamp_micros({time.time_ns() // 1000})"
                )
                visits = save_pages(
                    web.work_off(new_urls, label, max_passes=trigger_interval and 1),
                    object_store,
                )
                visits, page_ms = events.materialize_timed(visits)
                admission_tables = {"seen": new_urls, "queue_events": push_events}
                tables = union_tables(
                    build_fetch_tables(visits),
                    events.build_fetch_events(visits, page_ms),
                    admission_tables,
                )
            self.fetcher.commit(
                append=tables, label=label, notes={"offers_read": end_version}
            )

        def signal_and_clean_up() -> None:
            publish_signal(
                self.fetcher, "claim_checks", self.fetcher.last_written("claim_checks")
            )
            if web.owes_outcomes():
                publish_signal(self.fetcher, "backlog", self.fetcher.version())
            self.fetcher.tidy("seen")
            self.fetcher.free()

        signals = stream_signals(self.parser, "offers").union(
            stream_signals(self.fetcher, "backlog")
        )
        input_stream = parse_seed_urls(seed_lists).unionByName(
            signals, allowMissingColumns=True
        )
        return start_foreach_batch_query(
            input_stream,
            self.fetcher,
            "fetch",
            fetch_batch,
            trigger_interval,
            afterwards=signal_and_clean_up,
        )

    def start_parser(
        self,
        cross_domain: bool = False,
        trigger_interval: str | None = None,
        parser: Parser | None = None,
    ) -> StreamingQuery:
        """Start parsing pages queued by the fetcher, using `parser` if given, and enqueue their link targets."""

        def parse_batch(signals: DataFrame, label: str) -> None:
            start_version = self.parser.note("claims_read")
            end_version = self.fetcher.last_written("claim_checks")
            if end_version <= start_version:
                return
            claim_checks, pages = (
                self.fetcher.read(table, end_version, start_version)
                for table in ("claim_checks", "pages")
            )
            parsed = discovery.parse_objects(
                claim_checks, pages, cross_domain, parser, by="url"
            )
            parsed, page_ms = events.materialize_timed(parsed)
            tables = {
                "offers": deduplicate_by_min_depth(
                    parsed.selectExpr("explode(targets) AS url", "depth + 1 AS depth")
                ),
                "download_errors": discovery.download_errors(parsed),
                **discovery.build_parse_tables(parsed),
                **events.build_parse_events(parsed, page_ms),
            }
            unread_paths = self.parser.paths(
                "offers", since=self.fetcher.note("offers_read")
            )
            consumed_paths = set(self.parser.paths("offers")).difference(unread_paths)
            self.parser.commit(
                append=tables,
                label=label,
                retire=consumed_paths,
                notes={"claims_read": end_version},
            )

        def signal_and_clean_up() -> None:
            publish_signal(self.parser, "offers", self.parser.last_written("offers"))
            self.parser.free()

        return start_foreach_batch_query(
            stream_signals(self.fetcher, "claim_checks"),
            self.parser,
            "parse",
            parse_batch,
            trigger_interval,
            afterwards=signal_and_clean_up,
        )

    def run_until_idle(
        self,
        seed_lists: DataFrame,
        web: Web,
        cross_domain: bool = False,
        parser: Parser | None = None,
        object_store: ObjectStore | None = None,
    ) -> DataFrame:
        """Run both services until their queues are drained and no work is pending, then return the outcomes.

        Each service is started once. If one fails, the other is stopped.
        """
        with ExitStack() as stack:
            fetch_query = self.start_fetcher(
                seed_lists, web, _POLL_INTERVAL, object_store
            )
            stack.callback(fetch_query.stop)
            parse_query = self.start_parser(cross_domain, _POLL_INTERVAL, parser)
            stack.callback(parse_query.stop)
            parser_version = None
            while parser_version != (
                parser_version := self.parser.version()
            ) or self._has_unread_work(web):
                for query in (fetch_query, parse_query):
                    query.processAllAvailable()
                    if not query.isActive:
                        raise query.exception() or RuntimeError(
                            "a service was stopped before the crawl ended"
                        )
        return self.fetcher.read("outcomes")

    def _has_unread_work(self, web: Web) -> bool:
        return (
            self.parser.last_written("offers") > self.fetcher.note("offers_read")
            or self.fetcher.last_written("claim_checks")
            > self.parser.note("claims_read")
            or web.owes_outcomes()
        )

"""Crawl stages implemented as long-running streaming consumers.

Each service is also the `Store` for its outputs. `start` returns the running query. A service restarted on the
same folder resumes without data loss or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from crawlframe.operators import discovery
from crawlframe.operators.addresses import with_host
from crawlframe.operators.custom_parser import Parser
from crawlframe.operators.frontier import get_first_candidates
from crawlframe.operators.outcomes import build_fetch_tables
from crawlframe.operators.politeness import politeness_slots
from crawlframe.operators.robots import apply_robots
from crawlframe.operators.skew import skew_join
from crawlframe.operators.uploads import save_pages
from crawlframe.plans.state import OUTCOME_SCHEMA, TABLE_SCHEMAS
from crawlframe.plans.web import Web
from crawlframe.sources.archive import PageArchive
from crawlframe.sources.keyed import KeyedStore, materialize_keyed_table
from crawlframe.sources.objects import ObjectStore, load_objects
from crawlframe.sources.scratch import materialize
from crawlframe.sources.store import Store
from crawlframe.streaming.events import deduplicate_stream
from crawlframe.streaming.runner import start_foreach_batch_query

FETCH_TABLES = {
    name: TABLE_SCHEMAS[name]
    for name in ("pages", "claim_checks", "dead_letters", "counts")
}
PARSE_TABLES = {
    name: TABLE_SCHEMAS[name]
    for name in ("download_errors", "texts", "parse_errors", "counts")
}


class AdmitService(KeyedStore):
    """Deduplicates candidate URLs and appends the unseen ones to the `queue` table.

    `seen` has two tiers, both bucketed by URL: a one-time import of previously visited URLs, and the new URLs
    appended by each batch. A batch reads only the parts of `seen` that cover its URLs, without shuffling them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        schemas = {
            "queue": "url string, candidate_id bigint, depth int",
            "seen": "url string",
        }
        super().__init__(spark, folder, schemas, {"seen": "url"})

    def start(
        self,
        candidates: DataFrame,
        visited: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Consume `(candidate_id, url, depth)`; `visited` holds the URLs seen before the stream started."""
        self.commit(append={"seen": visited}, label="import")

        def admit_batch(batch: DataFrame, label: str) -> None:
            new_urls = materialize(self.unseen("seen", get_first_candidates(batch)))
            self.commit(append={"queue": new_urls, "seen": new_urls}, label=label)
            self.tidy("seen")
            self.free()

        return start_foreach_batch_query(
            candidates.select("url", "candidate_id", "depth"),
            self,
            "admit",
            admit_batch,
            trigger_interval,
        )


class PolitenessService(KeyedStore):
    """Appends fetch start times to `starts` and records each scheduled host's next available time in `hosts`."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        starts_schema = "item_id bigint, host string, start_at timestamp"
        hosts_schema = "host string, free_at timestamp"
        super().__init__(
            spark,
            folder,
            {"starts": starts_schema, "hosts": hosts_schema},
            {"hosts": "host"},
        )

    def start(
        self, items: DataFrame, policies: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume `(item_id, url, enqueued_at)` in `item_id` order; blocked and invalid items are not scheduled.

        `policies` is materialized once at startup, and each batch looks up only the policies for its hosts.
        """
        lookup_policies = materialize_keyed_table(policies, "host")

        def get_latest_host_state(hosts: DataFrame) -> DataFrame:
            return hosts.groupBy("host").agg(F.max("free_at").alias("free_at"))

        def schedule_batch(batch: DataFrame, label: str) -> None:
            batch_with_host = with_host(batch)
            allowed = apply_robots(batch, lookup_policies(batch_with_host)).where(
                "allowed"
            )
            ready = skew_join(
                allowed,
                get_latest_host_state(self.for_join("hosts", batch_with_host)),
                "host",
                "left",
            ).selectExpr(
                "item_id",
                "host",
                "delay_ms",
                "greatest(enqueued_at, free_at) AS ready_at",
            )
            starts = materialize(politeness_slots(ready, "ready_at", ["item_id"]))
            free_at = expr(
                "timestamp_micros(try_add(unix_micros(start_at), delay_ms * 1000))"
            )
            self.commit(
                append={
                    "starts": starts,
                    "hosts": get_latest_host_state(
                        starts.withColumn("free_at", free_at)
                    ),
                },
                label=label,
            )
            self.tidy("hosts", get_latest_host_state)
            self.free()

        return start_foreach_batch_query(
            items, self, "politeness", schedule_batch, trigger_interval
        )


class FetchService(Store):
    """Records each queue item's fetch outcome and commits its page together with its claim check or dead letter."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(
            spark,
            folder,
            {"outcomes": f"item_id bigint, {OUTCOME_SCHEMA}", **FETCH_TABLES},
        )

    def start(
        self,
        items: DataFrame,
        web: Web,
        trigger_interval: str | None = None,
        object_store: ObjectStore | None = None,
    ) -> StreamingQuery:
        """Consume `(item_id, url, depth)`. A URL that is queued twice gets two outcomes.

        With an `object_store`, a successful upload produces a claim check and a failed upload produces a dead letter.
        """

        def fetch_batch(batch: DataFrame, label: str) -> None:
            queue = batch.groupBy("url").agg(F.min("item_id").alias("item_id"))
            fetch_results = materialize(
                save_pages(web.visit(queue, label), object_store)
            )
            outcomes = materialize(
                skew_join(batch, fetch_results.drop("item_id", "body"), "url")
            )
            self.commit(append=build_fetch_tables(fetch_results, outcomes), label=label)

        return start_foreach_batch_query(
            items.select("item_id", "url", "depth"),
            self,
            "fetch",
            fetch_batch,
            trigger_interval,
        )


class ParseService(Store):
    """Parses each claimed page and appends its in-scope link targets to `children` at `depth + 1`."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        children_schema = "claim_id bigint, url string, depth int, n_links bigint"
        super().__init__(spark, folder, {"children": children_schema, **PARSE_TABLES})

    def start(
        self,
        claims: DataFrame,
        archive: PageArchive | ObjectStore,
        cross_domain: bool = False,
        trigger_interval: str | None = None,
        parser: Parser | None = None,
    ) -> StreamingQuery:
        """Consume `(claim_id, url, store_key, depth)`, deduplicated by `claim_id`.

        Each batch reads the current version of only the `archive` partitions that hold its pages, so pages stored
        after startup are visible. With an object store, each page is loaded once by the task that parses it. Failed
        loads and missing pages are both recorded as download errors.
        """

        def parse_batch(batch: DataFrame, label: str) -> None:
            is_page_archive = isinstance(archive, PageArchive)
            pages = (
                archive.load(batch)
                if is_page_archive
                else load_objects(batch, archive, strict=False)
            )
            parsed = materialize(
                discovery.parse_objects(batch, pages, cross_domain, parser)
            )
            links = parsed.selectExpr(
                "claim_id", "explode(targets) AS url", "depth + 1 AS depth"
            )
            tables = {
                "children": links.groupBy(links.columns).agg(
                    count("*").alias("n_links")
                ),
                "download_errors": discovery.download_errors(parsed),
                **discovery.build_parse_tables(parsed),
            }
            self.commit(append=tables, label=label)

        return start_foreach_batch_query(
            deduplicate_stream(claims, "claim_id"),
            self,
            "parse",
            parse_batch,
            trigger_interval,
            stateful=True,
        )


class ArchiveService(PageArchive):
    """A `PageArchive` that upserts a stream of writes, which may arrive out of order."""

    def start(
        self, writes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume `(put_id, store_key, url, saved_at, body)`."""
        return start_foreach_batch_query(
            writes,
            self,
            "upsert",
            lambda batch, label: self.upsert(batch, label=label),
            trigger_interval,
        )

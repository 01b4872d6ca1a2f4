"""Persistent crawl state shared by all batch jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crawlframe.operators import events
from crawlframe.operators.backlog import DownloadStore
from crawlframe.operators.frontier import deduplicate_by_min_depth, unseen
from crawlframe.plans.web import CRAWL_LANE
from crawlframe.sources.keyed import KeyedStore
from crawlframe.sources.tables import SCHEMAS

OUTCOME_SCHEMA = (
    "url string, depth int, host string, outcome string, status_code int, n_attempts int, reason string, "
    "store_key string, response_id bigint, finished_at timestamp"
)
_CLAIM_SCHEMA = "url string, store_key string, depth int, saved_at timestamp"
# `origin` records how a URL entered the crawl: 'import', 'seed', 'link', 'replay' or 'recovery'.
_ITEM_SCHEMA = "url string, depth int, origin string"

TABLE_SCHEMAS = {
    "frontier": _ITEM_SCHEMA,
    "visited": _ITEM_SCHEMA,
    "schedule": "url string, host string, delay_ms bigint, start_at timestamp",
    "outcomes": f"{OUTCOME_SCHEMA}, origin string",
    "pages": "put_id bigint, store_key string, url string, saved_at timestamp, body binary",
    "claim_checks": _CLAIM_SCHEMA,
    "parser_queue": _CLAIM_SCHEMA,
    "parsed_claims": "url string, claim_hash bigint",
    "texts": "url string, saved_at timestamp, text string, n_links bigint",
    "parse_errors": f"{_CLAIM_SCHEMA}, parse_error string",
    "download_errors": "url string, store_key string, depth int",
    "dead_letters": "letter_no bigint, url string, depth int, reason string, recorded_at timestamp",
    "counts": "counter string, value bigint, counted_at timestamp",
    "crawl_log": SCHEMAS["crawl_log"],
    "queue_events": SCHEMAS["queue_events"],
    "revisits": "url string, outcome string, status_code int, change string, n_new_links bigint",
    "gone_pages": "url string, status_code int, finished_at timestamp",
}

# Maps each queue table to its queue name in `queue_events`.
_QUEUE_NAME_BY_TABLE = {
    "frontier": "frontier",
    "parser_queue": "parser_queue",
    "dead_letters": "dlq",
}


def union_tables(*table_maps: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Union DataFrames by table name so they can be written in a single commit."""
    tables: dict[str, DataFrame] = {}
    for table_map in table_maps:
        tables |= {
            name: tables[name].unionByName(df) if name in tables else df
            for name, df in table_map.items()
        }
    return tables


def with_push_events(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return `tables` with a push event added to `queue_events` for each row in a queue table."""
    push_events = (
        events.build_push_events(tables[name], queue_name)
        for name, queue_name in _QUEUE_NAME_BY_TABLE.items()
        if name in tables
    )
    return union_tables(tables, *({"queue_events": df} for df in push_events))


class CrawlState(KeyedStore):
    """A crawl's queues, visited set and output tables.

    `frontier` and `parser_queue` contain only pending work. URLs are unique within `frontier` and `visited`.
    `visited` is bucketed by URL, so it is never shuffled and small batches read only a fraction of it.
    `crawl_log` and `queue_events` record crawl activity using the schemas that the reports expect.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder, TABLE_SCHEMAS, {"visited": "url"})

    def downloads(self) -> DownloadStore:
        """Return the store of all requests this crawl has made to live hosts."""
        return DownloadStore(self.spark, f"{self.folder}/downloads")

    def queued(self) -> DataFrame:
        """Return all pending URLs: the `frontier` plus the rate-limited backlog for live hosts."""
        frontier = self.read("frontier")
        return frontier.union(
            self.downloads().backlog(CRAWL_LANE).select(frontier.columns)
        )

    def next_wave(self) -> str:
        """Return the ID of the next frontier batch. It changes when a commit increments `n_waves`."""
        return f"wave-{self.note('n_waves')}"

    def take_over(
        self,
        visited: DataFrame | None = None,
        frontier: DataFrame | None = None,
        claims: DataFrame | None = None,
        letters: DataFrame | None = None,
        pages: DataFrame | None = None,
    ) -> None:
        """Import tables from an external crawl. Importing the same set of tables again is a no-op."""
        tables, origin = {}, lit("import")
        if frontier is not None:
            frontier = deduplicate_by_min_depth(frontier)
            known_urls = (
                self.queued().select("url").union(self.read("outcomes").select("url"))
            )
            tables["frontier"] = unseen(frontier, known_urls).withColumn(
                "origin", origin
            )
            visited = (
                frontier
                if visited is None
                else visited.unionByName(unseen(frontier, visited))
            )
        if visited is not None:
            tables["visited"] = self.unseen("visited", visited).withColumn(
                "origin", origin
            )
        if claims is not None:
            tables["parser_queue"] = claims.distinct().withColumnRenamed(
                "enqueued_at", "saved_at"
            )
        if letters is not None:
            tables["dead_letters"] = letters
        if pages is not None:
            tables["pages"] = pages
        self.commit(
            append=with_push_events(tables), label="-".join(["import", *tables])
        )

    def enqueue(
        self,
        new_urls: DataFrame,
        origin: str,
        also: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        clear: Iterable[str] = (),
    ) -> None:
        """Append new URLs to the frontier and visited set, committing them atomically with any other changes."""
        new_urls = new_urls.withColumn("origin", lit(origin))
        self.commit(
            union_tables(
                with_push_events({"frontier": new_urls, "visited": new_urls}),
                also or {},
            ),
            replace,
            clear,
        )
        self.tidy("visited")
        self.free()

"""Fetch backends for crawling live hosts or replaying captured responses."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from crawlframe.functions import urls
from crawlframe.operators.addresses import with_host
from crawlframe.operators.backlog import DownloadStore
from crawlframe.operators.downloader import ClientConfig, fetch_urls
from crawlframe.operators.frontier import unseen
from crawlframe.operators.outcomes import classify_outcomes, get_final_responses
from crawlframe.operators.robots import USER_AGENT, apply_robots, build_host_policies
from crawlframe.operators.skew import prefilter_by_keys
from crawlframe.plans.robots_cache import RobotsCache
from crawlframe.sources.keyed import KeyedStore
from crawlframe.sources.scratch import materialize

# Backlog lane that holds a live crawl's rate-limited URLs.
CRAWL_LANE = "crawl"


class Web(ABC):
    """Abstract source of robots.txt policies and pages.

    URLs must be unique within a `queue`. A `batch_id` identifies a batch of requests, so retrying the batch after a
    crash does not send duplicate requests.
    """

    #: Whether requests are rate-limited per host.
    is_paced = False

    @abstractmethod
    def policies(self, queue: DataFrame) -> DataFrame:
        """Return `build_host_policies` rows covering at least the hosts in `queue`."""

    @abstractmethod
    def visit(self, queue: DataFrame, batch_id: str, bodies: bool = True) -> DataFrame:
        """Validate, check robots.txt and fetch each queued URL. Returns its outcome and, optionally, its `body`."""

    def work_off(
        self, new_urls: DataFrame, batch_id: str, max_passes: int | None
    ) -> DataFrame:
        """Run `visit` incrementally. Callers submit each URL once, with its `depth` and `origin`.

        URLs still rate-limited after `max_passes` remain in the backlog, and a later batch returns their outcomes.
        """
        return self.visit(new_urls, batch_id)

    def owes_outcomes(self, batch_id: str | None = None) -> bool:
        """Return whether `work_off` has outcomes pending without new URLs, from the backlog or a retried batch."""
        return False

    def gate(self, queue: DataFrame) -> DataFrame:
        """Add the host, crawl delay and robots.txt decision to each URL, unless already present."""
        return (
            queue
            if "allowed" in queue.columns
            else apply_robots(queue, self.policies(queue))
        )


class CapturedWeb(Web):
    """Backend that replays captured responses and robots.txt downloads. Uncaptured URLs return 404.

    Each `visit` scans all captures but filters them to the requested URLs before the join.
    """

    def __init__(
        self,
        responses: DataFrame,
        robots_files: DataFrame,
        user_agent: str = USER_AGENT,
    ):
        self._responses = responses
        self._robots_files = robots_files
        self._user_agent = user_agent

    @cached_property
    def _policies(self) -> DataFrame:
        return materialize(
            build_host_policies(self._robots_files, self._user_agent), lasting=True
        )

    def policies(self, queue: DataFrame) -> DataFrame:
        return self._policies

    def visit(self, queue: DataFrame, batch_id: str, bodies: bool = True) -> DataFrame:
        return _classify_replayed_outcomes(
            self.gate(queue),
            get_final_responses(
                prefilter_by_keys(self._responses, queue, "url"), bodies
            ),
        )


class BucketedWeb(CapturedWeb):
    """Replay backend for multi-batch jobs. Each URL's final response is written once to `folder`, bucketed by URL.

    Each `visit` reads only the shards for the requested URLs and joins without shuffling or sorting page bodies.
    The robots.txt policies are likewise bucketed by host and filtered to the requested hosts at scan time.
    """

    def __init__(
        self,
        responses: DataFrame,
        robots_files: DataFrame,
        folder: str | None = None,
        user_agent: str = USER_AGENT,
    ):
        super().__init__(responses, robots_files, user_agent)
        self._tables = {
            "answers": get_final_responses(responses, bodies=True),
            "policies": build_host_policies(robots_files, user_agent),
        }
        schemas = {
            name: table.schema.toNullable().toDDL()
            for name, table in self._tables.items()
        }
        self._store = KeyedStore(
            responses.sparkSession,
            folder,
            schemas,
            {"answers": "url", "policies": "host"},
        )

    @cached_property
    def _stored(self) -> KeyedStore:
        self._store.commit(append=self._tables, label="import")
        return self._store

    def policies(self, queue: DataFrame) -> DataFrame:
        return self._stored.for_join("policies", with_host(queue))

    def visit(self, queue: DataFrame, batch_id: str, bodies: bool = True) -> DataFrame:
        checked_urls, final_responses = self._stored.join_sides(
            "answers", self.gate(queue), like=queue
        )
        return _classify_replayed_outcomes(
            checked_urls, final_responses if bodies else final_responses.drop("body")
        )


class LiveWeb(Web):
    """Backend that fetches from live hosts via `client`. Each robots.txt is fetched once and cached indefinitely."""

    is_paced = True

    def __init__(self, client: ClientConfig, downloads: DownloadStore):
        self._client = client
        self._downloads = downloads
        self._robots = RobotsCache(client, downloads)

    def policies(self, queue: DataFrame) -> DataFrame:
        return self._robots.policies(queue)

    def visit(self, queue: DataFrame, batch_id: str, bodies: bool = True) -> DataFrame:
        checked_urls = materialize(self.gate(queue))
        return self._outcomes(
            checked_urls,
            fetch_urls(
                checked_urls.where("allowed"), self._client, self._downloads, batch_id
            ),
            bodies,
        )

    def work_off(
        self, new_urls: DataFrame, batch_id: str, max_passes: int | None
    ) -> DataFrame:
        checked_urls = materialize(self.gate(new_urls))
        attempts = fetch_urls(
            checked_urls.where("allowed"),
            self._client,
            self._downloads,
            batch_id,
            max_passes,
            CRAWL_LANE,
            all_new=True,
        )
        completed_urls = attempts.where("retry_ms IS NULL").selectExpr(
            "url", "depth", "origin", "host", "true AS allowed"
        )
        return self._outcomes(
            checked_urls.unionByName(
                unseen(completed_urls, checked_urls), allowMissingColumns=True
            ),
            attempts,
        )

    def owes_outcomes(self, batch_id: str | None = None) -> bool:
        return bool(
            self._downloads.lane_folders(CRAWL_LANE)
            or batch_id
            and self._downloads.batch_folders(batch_id)
        )

    def _outcomes(
        self, checked_urls: DataFrame, attempts: DataFrame, bodies: bool = True
    ) -> DataFrame:
        timings = attempts.groupBy("url").agg(
            expr("timestamp_millis(min(start_ms)) AS requested_at"),
            expr("max(start_ms + duration_ms) - min(start_ms) AS total_ms"),
        )
        # Requests to a host never share a start time, so `start_ms` uniquely identifies each attempt for a URL.
        final_responses = get_final_responses(
            attempts.withColumn("response_id", col("start_ms")), bodies
        )
        # Force sort-merge joins: a broadcast would route bodies through the driver and limit parsing to the few URL scan tasks.
        outcomes = classify_outcomes(
            checked_urls,
            final_responses.drop("total_ms")
            .join(timings.hint("merge"), "url")
            .hint("merge"),
        )
        is_pending = expr(
            "n_attempts > 0 AND host != '' AND response_id IS NULL"
        ) & urls.has_http_scheme("url")
        return outcomes.where(~is_pending)


def _classify_replayed_outcomes(
    checked_urls: DataFrame, final_responses: DataFrame
) -> DataFrame:
    return classify_outcomes(
        checked_urls, final_responses.selectExpr("*", "timestamp(NULL) AS requested_at")
    )

"""Cache robots.txt policies for a live crawl. Each host's file is downloaded and parsed once, then looked up by key."""

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis

from crawlframe.functions import markup
from crawlframe.operators.addresses import filter_urls_with_host
from crawlframe.operators.backlog import DownloadStore
from crawlframe.operators.downloader import ClientConfig, run_passes
from crawlframe.operators.robots import (
    MIN_DELAY_MS,
    build_host_policies,
    build_robots_urls,
)
from crawlframe.sources.keyed import KeyedStore
from crawlframe.sources.scratch import scratch_scope

#: The batch and lane name for robots.txt downloads.
ROBOTS_BATCH = "robots"


class RobotsCache(KeyedStore):
    """A cache with a `policies` row for every requested host, even if no rules apply to the client's user agent.

    The cache is derived from the stored downloads and checkpoints its read offset. No request is repeated after a
    crash, and each user agent gets a separate cache built from the same files.
    """

    def __init__(self, client: ClientConfig, downloads: DownloadStore):
        folder = f"{downloads.folder}/policies-{sha256(client.user_agent.encode()).hexdigest()[:16]}"
        schema = (
            build_host_policies(
                read_robots_downloads(downloads, since=downloads.version())
            )
            .schema.toNullable()
            .toDDL()
        )
        super().__init__(
            downloads.spark, folder, {"policies": schema}, {"policies": "host"}
        )
        self._client = replace(client, max_attempts=1)
        self._downloads = downloads

    def policies(self, queue_df: DataFrame) -> DataFrame:
        """Return `build_host_policies` rows for at least the queued URLs' hosts, downloading cache misses first."""
        self._catch_up()
        requests_df = self.unseen(
            "policies", build_robots_urls(queue_df, position="url")
        ).selectExpr(
            "robots_url AS url",
            "host",
            f"{MIN_DELAY_MS}L AS delay_ms",
            "NULL AS depth",
            "NULL AS origin",
        )
        with scratch_scope(self.spark):
            self._downloads.enqueue(requests_df, ROBOTS_BATCH, self._client.pass_s)
        self._catch_up()
        return self.for_join("policies", filter_urls_with_host(queue_df))

    def _catch_up(self) -> None:
        """Run the pending downloads, then parse and cache any that have not been processed yet."""
        run_passes(self._client, self._downloads, ROBOTS_BATCH, ROBOTS_BATCH)
        since = self.note("downloads_read")
        if self._downloads.batch_folders(ROBOTS_BATCH, since):
            robots_df = read_robots_downloads(self._downloads, since)
            policies_df = (
                robots_df.select("host")
                .distinct()
                .join(
                    build_host_policies(robots_df, self._client.user_agent),
                    "host",
                    "left",
                )
            )
            self.commit(
                append={"policies": policies_df},
                notes={"downloads_read": self._downloads.version()},
            )
            self.tidy("policies")
            self.free()


def read_robots_downloads(downloads: DownloadStore, since: int = 0) -> DataFrame:
    """Read the robots.txt downloads after the first `since` commits, including failures, as a `robots_files` table."""
    return downloads.read_folders(
        "attempts", downloads.batch_folders(ROBOTS_BATCH, since)
    ).select(
        col("start_ms").alias("fetch_id"),
        "host",
        timestamp_millis("start_ms").alias("fetched_at"),
        "status_code",
        markup.decode_html("body").alias("body"),
    )

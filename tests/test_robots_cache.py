"""Tests that a live crawl fetches robots.txt once per mock host and never rereads the raw download."""

import pytest

from crawlframe.operators.backlog import DownloadStore
from crawlframe.operators.downloader import ClientConfig
from crawlframe.plans.robots_cache import RobotsCache
from crawlframe.sources.http import InstantClock
from tests.helpers import assert_same_rows, exchanged_columns, make_df
from tests.sites import HOME, LoggingTransport

DELAYS = [("a.test", 2000), ("b.test", None), ("unreachable.test", None)]
ROBOTS_URLS = [f"https://{host}/robots.txt" for host, _ in DELAYS]


def make_queue(spark, n_hosts: int):
    return make_df(
        spark,
        "url string",
        [("%",), (HOME,), *((f"https://{host}/page",) for host, _ in DELAYS[:n_hosts])],
    )


def test_cache_reads_policies_only_for_queued_hosts(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    client = ClientConfig(LoggingTransport(tmp_path), InstantClock())
    cache = RobotsCache(client, DownloadStore(spark))
    for n_hosts in (2, 3, 1):
        policies = cache.policies(make_queue(spark, n_hosts))
        assert all("/policies/" in path for path in policies.inputFiles())
        assert "rules" not in exchanged_columns(policies)
        assert_same_rows(policies.select("host", "crawl_delay_ms"), DELAYS[:n_hosts])
    assert [request.url for request in client.transport.requests()] == ROBOTS_URLS


@pytest.mark.parametrize("n_commits", [1, 2], ids=["booked", "downloaded"])
def test_crash_before_storing_policies_does_not_duplicate_requests(
    spark, tmp_path, n_commits
):
    class CrashingDownloadStore(DownloadStore):
        def commit(self, *args, **kwargs) -> None:
            super().commit(*args, **kwargs)
            if self.version() == n_commits:
                raise OSError("crash")

    client = ClientConfig(LoggingTransport(tmp_path), InstantClock())
    folder = str(tmp_path / "downloads")
    with pytest.raises(OSError, match="crash"):
        RobotsCache(client, CrashingDownloadStore(spark, folder)).policies(
            make_queue(spark, 3)
        )
    policies = RobotsCache(client, DownloadStore(spark, folder)).policies(
        make_queue(spark, 3)
    )
    assert_same_rows(policies.select("host", "crawl_delay_ms"), DELAYS)
    assert [request.url for request in client.transport.requests()] == ROBOTS_URLS

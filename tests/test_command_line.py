"""Tests for the command-line interface."""

import pytest

from crawlframe import __main__ as command_line
from crawlframe.operators.downloader import ClientConfig
from crawlframe.queries import catalog
from crawlframe.sources.http import InstantClock
from crawlframe.sources.store import Store
from crawlframe.streaming.crawl import StreamingCrawl
from tests.helpers import assert_same_rows, collect_rows, write_tables
from tests.sites import BODIES, HOME, EXPECTED_OUTCOMES, LoggingTransport


@pytest.fixture
def made_up_site(tmp_path, monkeypatch) -> None:
    monkeypatch.setattr(
        command_line,
        "_client",
        lambda options: ClientConfig(LoggingTransport(tmp_path), InstantClock()),
    )


def test_list_describes_every_job(capsys):
    command_line.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_run_persists_state_between_invocations(spark, tmp_path):
    data_dir = write_tables(tmp_path, start_urls=[(1, "u")])
    for output_dir, expected_admitted in [
        (f"{data_dir}/first", True),
        (f"{data_dir}/second", False),
    ]:
        command_line.main(
            [
                "run",
                "seed_frontier",
                "--data",
                data_dir,
                "--state",
                f"{data_dir}/state",
                "--output",
                output_dir,
            ]
        )
        assert collect_rows(spark.read.parquet(output_dir)) == [
            ("u", 0, 1, expected_admitted)
        ]


def test_report_rejects_state_option():
    with pytest.raises(SystemExit, match="stores nothing"):
        command_line.main(
            ["run", "fetch_errors", "--data", "anywhere", "--state", "anywhere"]
        )


def test_crawl_and_export(spark, tmp_path, made_up_site):
    single_wave_args = [
        "--seed",
        f"{HOME},{HOME}%zz",
        "--max-waves",
        "1",
        "--bucket",
        f"{tmp_path}/bucket",
    ]
    command_line.main(["crawl", "--state", f"{tmp_path}/state", *single_wave_args])
    command_line.main(
        ["export", "--state", f"{tmp_path}/state", "--data", f"{tmp_path}/tables"]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/tables/page_store.parquet").select("url")
    ) == [(HOME,)]
    assert (tmp_path / "bucket" / "a.test" / "index.html").read_bytes() == BODIES[HOME]


def test_fetcher_and_parser_consume_each_others_output(spark, tmp_path, made_up_site):
    for command in (["fetcher", "--seed", HOME], ["parser"], ["fetcher"]):
        command_line.main([*command, "--state", f"{tmp_path}/state"])
    outcomes_df = StreamingCrawl(spark, f"{tmp_path}/state").fetcher.read("outcomes")
    assert_same_rows(
        outcomes_df.select("url", "depth", "outcome"),
        [row for row in EXPECTED_OUTCOMES if row[1] <= 1],
    )


def test_superseded_lists_folders_without_deleting_them(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path / "downloads"), {"queue": "id bigint"})
    store.commit(append={"queue": spark.range(1)})
    old_paths = store.paths("queue")
    store.commit(clear=["queue"])
    command_line.main(["superseded", "--state", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == old_paths == store.superseded()

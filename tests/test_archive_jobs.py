"""Tests for archive history pruning and sitemap export. The pages and malicious host names are synthetic."""

from pathlib import Path
from xml.etree import ElementTree

import pytest

from crawlframe.operators.robots import build_host_policies
from crawlframe.plans import sitemaps
from crawlframe.plans.sitemaps import SitemapExport
from crawlframe.reports.history import get_snapshot_as_of
from crawlframe.sources import write_log
from crawlframe.sources.write_log import WriteLog
from tests.helpers import (
    assert_same_rows,
    at,
    exchanged_columns,
    make_df,
    collect_rows,
    stored_rows,
)

DAY = 86_400
NAMESPACE = "{http://www.sitemaps.org/schemas/sitemap/0.9}"


def test_prune_rewrites_only_days_with_removed_writes(spark):
    history = [
        (1, "k", "u", 0, b"1"),
        (2, "k", "v", 0, b""),
        (3, "k", "u", DAY, b"3"),
        (4, "k", "u", DAY, b"\xff"),
    ]
    history += [(5, "k", "u", 5 * DAY, b"5"), (6, "j", "u", 2 * DAY, b"6")]
    writes_df = make_df(
        spark,
        "page_store",
        [(*fields, at(seconds), body) for *fields, seconds, body in history],
    )
    archive = WriteLog(spark)
    archive.add(writes_df)
    unchanged_paths = archive.paths("writes")[2:]

    def failing_rename(source: str, target: str) -> None:
        raise OSError("crash")

    failing_archive = WriteLog(spark, archive.folder)
    failing_archive._files.rename = failing_rename
    with pytest.raises(OSError, match="crash"):
        failing_archive.prune(at(3 * DAY))
    assert archive.read("writes").count() == 6

    for _ in range(2):
        archive.prune(at(3 * DAY))
    assert archive.version() == 2 and archive.paths("writes")[:2] == unchanged_paths
    assert stored_rows(archive.folder, "writes") == 4 and archive.superseded() == []
    assert_same_rows(
        archive.read("removed").select("put_id", "n_bytes"), [(1, 1), (3, 1)]
    )
    for as_of in (at(3 * DAY), at(9 * DAY)):
        assert_same_rows(
            get_snapshot_as_of(archive.read("writes"), as_of),
            collect_rows(get_snapshot_as_of(writes_df, as_of)),
        )

    archive.add(make_df(spark, "page_store", [(7, "k", "v", at(1), b"late")]))
    archive.prune(at(3 * DAY))
    assert_same_rows(
        archive.inventory().where("kept").select("put_id"), zip([4, 5, 6, 7])
    )


def test_batched_prune_avoids_shuffling_bodies_and_resumes_after_crash(
    spark, monkeypatch
):
    session = spark.newSession()
    body_exchanged_per_commit = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(write_log, "_TASKS_PER_PART", 1)
    monkeypatch.setattr(write_log, "_MOST_BROADCAST_IDS", 8)

    class FailingWriteLog(WriteLog):
        def commit(self, append, **kwargs) -> None:
            super().commit(append, **kwargs)
            if "removed" in append:
                body_exchanged_per_commit.append(
                    "body" in exchanged_columns(append["writes"])
                )

        def free(self) -> None:
            super().free()
            if len(body_exchanged_per_commit) == 1:
                raise OSError("crash")

    # Four partitions of eight writes each: pruning removes every other write from three, and all but the last from one.
    archive = FailingWriteLog(session)
    archive.add(
        session.range(0, 32, 1, 4).selectExpr(
            *("id AS put_id", "'k' AS store_key", "string(least(id DIV 2, 12)) AS url"),
            *("timestamp_seconds(id) AS saved_at", "binary(string(id)) AS body"),
        )
    )
    with pytest.raises(OSError, match="crash"):
        archive.prune(at(0))
    assert (
        stored_rows(archive.folder, "writes") == 24
        and archive.inventory().count() == 32
    )

    monkeypatch.setattr(write_log, "_MOST_BROADCAST_IDS", 6)
    archive.prune(at(0))
    retained_ids = [*range(1, 24, 2), 31]
    assert body_exchanged_per_commit == [False, False, True] and stored_rows(
        archive.folder, "writes"
    ) == len(retained_ids)
    assert_same_rows(
        archive.read("writes").select("put_id", "body"),
        [(n, b"%d" % n) for n in retained_ids],
    )
    assert_same_rows(
        archive.read("removed").select("put_id"),
        [(n,) for n in range(32) if n not in retained_ids],
    )


def export_and_parse_sitemaps(
    spark, folder: Path, urls: list[str], per_file: int
) -> dict[Path, list[str]]:
    """Export sitemaps and return the parsed `<loc>` URLs of each XML file, keyed by path."""
    writes_df = make_df(
        spark,
        "page_store",
        [(n, "key", url, at(0.5), b"") for n, url in enumerate(urls)],
    )
    robots_df = make_df(
        spark,
        "robots_files",
        [(1, "a.test", at(0), 200, "User-agent: *\nDisallow: /private")],
    )
    SitemapExport(spark, str(folder)).export(
        writes_df, build_host_policies(robots_df), per_file
    )
    xml_paths = sorted(folder.parent.rglob("*.xml"))
    return {
        path: [loc.text for loc in ElementTree.parse(path).iter(f"{NAMESPACE}loc")]
        for path in xml_paths
    }


def test_sitemaps_are_well_formed_indexed_and_replaced(spark, tmp_path):
    too_long_url = "http://a.test/" + "ü" * 339
    folder = tmp_path / "export"
    unchanged_urls = ["http://a.test/&amp;<'\">", "HTTP://a.test/b", "http://a.test/c"]
    unchanged_urls += ["http://../x", "http://A.test:80/", "https://a.test"]
    urls = [
        *unchanged_urls,
        "http://a.test/ü b",
        "http://a.test/%C3%BC%20b",
        "http://a.test/private",
        "ftp://a.test/",
        too_long_url,
    ]
    locs_by_path = export_and_parse_sitemaps(spark, folder, urls, per_file=3)
    export = SitemapExport(spark, str(folder))
    expected_locs = sorted([*unchanged_urls, "http://a.test/%C3%BC%20b"])
    assert (
        sorted(
            loc
            for path, locs in locs_by_path.items()
            if "index" not in path.name
            for loc in locs
        )
        == expected_locs
    )
    assert_same_rows(
        export.entries().select("loc", "lastmod"),
        [(loc, at(0)) for loc in expected_locs],
    )
    assert collect_rows(export.read("too_long")) == [(too_long_url, 2048)]
    assert {path.parent.parent for path in locs_by_path} == {Path(export.location())}
    indexed_paths = [
        path.parent / loc.split("/")[-1]
        for path in locs_by_path
        if "index" in path.name
        for loc in locs_by_path[path]
    ]
    assert (
        indexed_paths == [path for path in locs_by_path if "index" not in path.name]
        and len(indexed_paths) == 5
    )

    new_locs_by_path = export_and_parse_sitemaps(
        spark, folder, ["http://b.test/"], per_file=3
    )
    assert list(new_locs_by_path.values()) == [
        ["http://b.test/sitemap-1.xml"],
        ["http://b.test/"],
    ]


def test_no_file_exceeds_the_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sitemaps, "_MAX_FILE_BYTES", 50_000)
    monkeypatch.setattr(sitemaps, "MAX_ENTRIES", 10)
    urls = [f"http://a.test/{n:02d}{'&' * 2000}" for n in range(60)]
    locs_by_path = export_and_parse_sitemaps(
        spark, tmp_path / "export", urls, per_file=10
    )
    assert all(
        path.stat().st_size <= 50_000 and len(locs) <= 10
        for path, locs in locs_by_path.items()
    )
    assert (
        sorted(
            loc
            for path, locs in locs_by_path.items()
            if "index" not in path.name
            for loc in locs
        )
        == urls
    )
    assert sum("index" in path.name for path in locs_by_path) > 1
    with pytest.raises(ValueError, match="entries"):
        export_and_parse_sitemaps(spark, tmp_path / "export", urls, per_file=11)

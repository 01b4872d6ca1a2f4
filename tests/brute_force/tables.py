"""Load a directory of crawl tables into memory and provide lookups shared by several jobs."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import markup, records, robots, urls


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def targets(url: str, body: bytes, cross_domain: bool = True) -> list[str]:
    """Return the target URLs of a page's resolvable links, including duplicates."""
    resolved = (urls.resolve(url, href) for href in markup.extract_hrefs(body))
    return [
        link
        for link in resolved
        if link is not None and (cross_domain or urls.host(link) == urls.host(url))
    ]


class Tables:
    """Lazily load each table as an attribute holding a list of rows, with columns accessible as row attributes."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self._data_dir}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    @cached_property
    def seeds(self) -> set[str]:
        return {
            seed
            for row in self.start_urls
            for seed in (row.urls or "").split(",")
            if seed
        }

    @cached_property
    def writes(self) -> list:
        return sorted(self.page_store, key=lambda write: (write.saved_at, write.put_id))

    @cached_property
    def history(self) -> dict[str, list]:
        return group_by(self.writes, lambda write: write.url)

    @cached_property
    def bodies(self) -> dict[str, bytes]:
        return {write.url: write.body for write in self.writes}

    @cached_property
    def objects(self) -> dict[str, bytes]:
        return {write.store_key: write.body for write in self.writes}

    @cached_property
    def letters(self) -> list[SimpleNamespace]:
        lines = sorted(
            (line for line in self.queue_dump if line.queue_name == "dlq"),
            key=lambda line: line.line_id,
        )
        return [
            SimpleNamespace(
                url=url,
                depth=depth,
                reason=reason,
                cause=records.cause(reason),
                at=recorded_at,
            )
            for is_bad, url, depth, _, reason, recorded_at in (
                records.record("dlq", line.payload) for line in lines
            )
            if not is_bad
        ]

    @cached_property
    def downloads(self) -> dict[str, list[str]]:
        """Each host's robots.txt bodies in chronological order, with an empty string for each failed download."""
        files = sorted(
            self.robots_files, key=lambda file: (file.fetched_at, file.fetch_id)
        )
        by_host = group_by(files, lambda file: file.host)
        return {
            host: [(f.status_code == 200 and f.body) or "" for f in group]
            for host, group in by_host.items()
        }

    def robots_txt(self, host: str, index: int = 0) -> str:
        return self.downloads.get(host, [""])[index]

    def allows(self, url: str) -> bool:
        return (
            urls.host(url) is not None
            and robots.evaluate_rules(self.robots_txt(urls.host(url)), url)[0]
        )

    @cached_property
    def captures(self) -> dict[str, list]:
        """Each URL's responses ordered by attempt number, deduplicated to the first capture of each attempt."""
        first_captures = {
            (r.url, r.attempt): r
            for r in sorted(self.responses, key=lambda r: -r.response_id)
        }
        return group_by(
            (first_captures[key] for key in sorted(first_captures)), lambda r: r.url
        )

    def attempts_made(self, url: str) -> list:
        attempts = []
        for attempt in self.captures.get(url, []):
            if 0 <= attempt.attempt <= 2 and not (
                attempts and attempts[-1].status_code == 200
            ):
                attempts.append(attempt)
        return attempts

    def outcome(self, url: str) -> tuple:
        """Return the URL's fetch result as `(outcome, status_code, n_attempts, reason, store_key)`."""
        if not self.allows(url):
            return (
                "invalid_url" if urls.host(url) is None else "robots_blocked",
                None,
                0,
                None,
                None,
            )
        attempts = self.attempts_made(url) or [SimpleNamespace(status_code=404)]
        last = attempts[-1]
        if last.status_code != 200:
            reason = (
                last.error
                if last.status_code is None
                else f"non-200 status code: {last.status_code}"
            )
            return "fetch_failed", last.status_code, len(attempts), reason, None
        if last.error is not None:
            return "read_error", 200, len(attempts), last.error, None
        if last.body is None:
            return "nil_body", 200, len(attempts), "Nil Body Response", None
        return "fetched", 200, len(attempts), None, urls.storage_key(url)

    def leads_to(self, url: str, cross_domain: bool = False) -> list[str]:
        is_fetched = self.outcome(url)[0] == "fetched"
        return (
            targets(url, self.attempts_made(url)[-1].body, cross_domain)
            if is_fetched
            else []
        )

    @cached_property
    def links(self) -> set[tuple[str, str]]:
        return {
            (c.parent_url, c.url) for c in self.candidates if c.parent_url is not None
        }

    @cached_property
    def host_edges(self) -> set[tuple[str, str]]:
        pairs = {
            (urls.host(source), urls.host(target)) for source, target in self.links
        }
        return {
            (source, target)
            for source, target in pairs
            if source and target and source != target
        }

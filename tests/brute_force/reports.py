"""Row-by-row reference implementations of the relational jobs, to catch errors shared by a job and its SQL query."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from itertools import combinations, groupby, pairwise

from tests.brute_force import urls
from tests.brute_force.jobs import MILLISECOND, queued_depths, sha256
from tests.brute_force.tables import Tables, group_by

REPORTS: dict[str, Callable[[Tables], Iterable[tuple]]] = {}

SECOND, MINUTE, HOUR, DAY = (
    timedelta(seconds=seconds) for seconds in (1, 60, 3600, 86_400)
)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def report(rows: Callable) -> Callable:
    REPORTS[rows.__name__] = rows
    return rows


def floor_timestamp(timestamp: datetime, interval: timedelta) -> datetime:
    return timestamp - (timestamp - EPOCH) % interval


def deduplicate(rows: Iterable, id_column: str) -> list:
    return list({getattr(row, id_column): row for row in rows}.values())


def get_log_events(t: Tables, *ops: str) -> list:
    events = (
        event
        for event in deduplicate(t.crawl_log, "event_id")
        if not ops or event.op in ops
    )
    return sorted(events, key=lambda event: (event.ts, event.event_id))


def get_on_time_events(t: Tables, *ops: str) -> list:
    return [
        event
        for event in get_log_events(t, *ops)
        if event.arrived_at - event.ts <= 10 * MINUTE
    ]


def group_by_host(events: Iterable) -> dict[str, list]:
    return group_by(
        (event for event in events if event.host is not None), lambda event: event.host
    )


def count_failures(events: Iterable) -> int:
    return sum(not event.ok for event in events)


def unseen_candidates_by_url(t: Tables) -> dict[str, list]:
    seen = {row.url for row in t.visited}
    return group_by(
        (c for c in t.candidates if c.url and c.url not in seen), lambda c: c.url
    )


def candidate_urls_by_host(t: Tables) -> dict[str, list[str]]:
    return group_by(
        (
            url
            for url in {candidate.url for candidate in t.candidates}
            if urls.host(url)
        ),
        urls.host,
    )


def week_before_last_write(t: Tables) -> datetime:
    return t.writes[-1].saved_at - 7 * DAY


@report
def seed_frontier(t):
    seed_counts = Counter(
        seed for row in t.start_urls for seed in (row.urls or "").split(",") if seed
    )
    seen = {row.url for row in t.visited}
    return [(url, 0, n, url not in seen) for url, n in seed_counts.items()]


@report
def validate_urls(t):
    for url in {candidate.url for candidate in t.candidates}:
        parts = urls.parse(url)
        yield url, parts is not None, parts and (parts.scheme or ""), urls.host(url)


@report
def scope_links(t):
    for candidate in deduplicate(t.candidates, "candidate_id"):
        if candidate.parent_url is not None:
            source_host = urls.host(candidate.parent_url)
            target_host = urls.host(candidate.url)
            is_usable = None not in (source_host, target_host) and candidate.url != ""
            yield candidate.candidate_id, source_host, target_host, is_usable and source_host == target_host, is_usable


@report
def storage_keys(t):
    urls_by_key = group_by(
        {candidate.url for candidate in t.candidates if candidate.url}, urls.storage_key
    )
    return [
        (url, key, len(key_urls))
        for key, key_urls in urls_by_key.items()
        for url in key_urls
    ]


@report
def admit_urls(t):
    for url, group in unseen_candidates_by_url(t).items():
        yield url, min(c.depth for c in group), min(c.found_at for c in group), len(
            deduplicate(group, "candidate_id")
        )


@report
def merge_visited(t):
    return [(row.url, row.depth, False) for row in t.visited] + [
        (url, depth, True) for url, depth, *_ in admit_urls(t)
    ]


@report
def next_batch(t):
    events_by_url = group_by(t.crawl_log, lambda event: event.url)
    pending = [
        item
        for item in t.frontier
        if all(e.ts < item.enqueued_at for e in events_by_url.get(item.url, []))
    ]
    pending.sort(key=lambda item: item.item_id)
    return [
        (item.item_id, position, item.url, item.depth)
        for position, item in enumerate(pending[:500], 1)
    ]


@report
def robots_targets(t):
    items = sorted(
        (item for item in t.frontier if urls.is_requestable(item.url)),
        key=lambda item: item.item_id,
    )
    fetched_hosts = {file.host for file in t.robots_files}
    for host, host_items in group_by(items, lambda item: urls.host(item.url)).items():
        if host not in fetched_hosts:
            yield host, f"{urls.parse(host_items[0].url).scheme}://{host}/robots.txt", len(
                host_items
            )


@report
def fetch_archived(t):
    for url, depth in queued_depths(t).items():
        responses = [
            response
            for response in t.captures.get(url, [])
            if 0 <= response.attempt <= 2
        ]
        for response in responses:
            digest = None if response.body is None else sha256(response.body)
            yield url, response.attempt, depth, True, response.status_code, response.content_type, digest, response.error
        if not responses:
            yield url, 0, depth, False, 404, None, None, None


@report
def settle_attempts(t):
    for url in t.captures:
        if attempts := t.attempts_made(url):
            last = attempts[-1]
            total_ms = sum(attempt.duration_ms for attempt in attempts)
            yield url, last.response_id, last.status_code == 200, last.status_code, last.error, len(
                attempts
            ), total_ms


@report
def load_pages(t):
    latest_writes = {write.store_key: write for write in t.writes}
    for claim in deduplicate(t.claim_checks, "claim_id"):
        result = "download_error", None, None
        if page := latest_writes.get(claim.store_key):
            result = (
                "loaded" if page.url == claim.url else "overwritten",
                len(page.body),
                sha256(page.body),
            )
        yield claim.claim_id, claim.url, claim.store_key, claim.depth, *result


@report
def stream_archive_upsert(t):
    for key, (*earlier, latest) in group_by(
        t.writes, lambda write: write.store_key
    ).items():
        yield key, latest.put_id, latest.url, latest.saved_at, sha256(latest.body), len(
            earlier
        ) + 1


@report
def archive_snapshot(t):
    for url, snapshot in {
        write.url: write
        for write in t.writes
        if write.saved_at <= week_before_last_write(t)
    }.items():
        yield url, snapshot.put_id, snapshot.saved_at, sha256(
            snapshot.body
        ), snapshot.body != t.bodies[url]


@report
def prune_archive(t):
    for writes in group_by(
        t.writes, lambda write: (write.url, write.store_key)
    ).values():
        for w, next_write in pairwise([*writes, None]):
            retained = (
                next_write is None or next_write.saved_at > week_before_last_write(t)
            )
            yield w.put_id, w.url, w.store_key, w.saved_at, retained, len(w.body), (
                sha256(w.body) if retained else None
            )


@report
def page_change_history(t):
    for url, writes in t.history.items():
        versions = [list(run) for _, run in groupby(writes, lambda write: write.body)]
        for version, (run, next_run) in enumerate(pairwise([*versions, None]), 1):
            yield url, version, run[0].saved_at, next_run and next_run[0].saved_at, len(
                run
            ), sha256(run[0].body)


@report
def recrawl_priority(t):
    for url, writes in t.history.items():
        if span := writes[-1].saved_at - writes[0].saved_at:
            n_checks = len(writes) - 1
            n_changes = sum(old.body != new.body for old, new in pairwise(writes))
            change_rate = (
                math.log((n_checks + 0.5) / (n_checks - n_changes + 0.5))
                * n_checks
                / (span / DAY)
            )
            age_days = (t.writes[-1].saved_at - writes[-1].saved_at) / DAY
            yield url, n_checks, n_changes, change_rate, 1 - math.exp(
                -change_rate * age_days
            )


@report
def pages_fetched(t):
    totals = Counter()
    hourly_counts = Counter(
        (e.node, floor_timestamp(e.ts, HOUR))
        for e in get_log_events(t, "fetch")
        if e.status_code == 200
    )
    for (node, hour), n in hourly_counts.items():
        totals[node] += n
        yield node, hour, n, totals[node]


@report
def fetch_errors(t):
    failures = (event for event in get_log_events(t, "fetch") if not event.ok)
    for key, events in group_by(
        failures, lambda e: (e.host or "", e.status_code or 0, e.error_type or "")
    ).items():
        yield *key, len(events), len({event.url for event in events} - {None}), events[
            -1
        ].ts


@report
def robots_blocked(t):
    for host, events in group_by(
        get_log_events(t, "robots"), lambda event: event.host or ""
    ).items():
        yield host, len(events), count_failures(events), count_failures(events) / len(
            events
        )


@report
def parse_yield(t):
    parsed = (event for event in get_log_events(t, "parse") if event.ok)
    for (host, day), events in group_by(
        parsed, lambda event: (event.host or "", event.ts.date())
    ).items():
        link_counts = [event.n_links for event in events]
        yield host, day, len(events), sum(filter(None, link_counts)), link_counts.count(
            0
        )


@report
def storage_errors(t):
    for (op, hour), events in group_by(
        get_log_events(t, "upload", "download"),
        lambda e: (e.op, floor_timestamp(e.ts, HOUR)),
    ).items():
        yield op, hour, len(events), count_failures(events), count_failures(
            events
        ) / len(events)


@report
def latency_histogram(t):
    eligible = get_log_events(t, "fetch", "upload", "download") + [
        event for event in get_log_events(t, "parse") if event.ok
    ]
    timed_events = (event for event in eligible if event.duration_ms is not None)
    for (node, op), events in group_by(
        timed_events, lambda event: (event.node, event.op)
    ).items():
        durations = [event.duration_ms for event in events]
        for bound in "5 10 25 50 100 250 500 1000 2500 5000 10000 +Inf".split():
            yield node, op, bound, sum(ms <= float(bound) for ms in durations), len(
                durations
            ), sum(durations)


@report
def crawl_funnel(t):
    for host, events in group_by_host(
        event for event in t.crawl_log if event.url is not None
    ).items():
        ops = ("robots", "fetch", "upload", "download", "parse")
        passed_urls = {
            op: {event.url for event in events if event.op == op and event.ok}
            for op in ops
        }
        n_seen = len({event.url for event in events})
        yield host, n_seen, *map(len, passed_urls.values()), len(
            passed_urls["upload"] - passed_urls["parse"]
        )


@report
def host_outages(t):
    for host, events in group_by_host(get_log_events(t, "fetch")).items():
        for run, next_run in pairwise(
            [*(list(run) for _, run in groupby(events, lambda event: event.ok)), None]
        ):
            if count_failures(run) >= 5:
                wasted_ms = sum(event.duration_ms or 0 for event in run)
                yield run[0].event_id, host, run[0].ts, run[-1].ts, len(
                    run
                ), wasted_ms, next_run and next_run[0].ts


@report
def queue_depth(t):
    windows = group_by(
        deduplicate(t.queue_events, "event_id"),
        lambda e: (e.queue_name, floor_timestamp(e.ts, 5 * SECOND)),
    )
    depths = Counter()
    for queue, start in sorted(windows):
        net_change = sum(event.delta for event in windows[queue, start])
        depths[queue] += net_change
        yield queue, start + 5 * SECOND, net_change, depths[queue]


@report
def queue_wait_times(t):
    entries = []
    for (queue, _), events in group_by(
        t.queue_events, lambda event: (event.queue_name, event.entry_id)
    ).items():
        if pushed_at := min(
            (event.ts for event in events if event.delta > 0), default=None
        ):
            popped_at = min(
                (
                    event.ts
                    for event in events
                    if event.delta < 0 and event.ts >= pushed_at
                ),
                default=None,
            )
            entries.append(
                (
                    queue,
                    floor_timestamp(pushed_at, HOUR),
                    popped_at and (popped_at - pushed_at) // MILLISECOND,
                )
            )
    for (queue, hour), group in group_by(entries, lambda entry: entry[:2]).items():
        waits = sorted(wait for *_, wait in group if wait is not None)
        ranks = (-(-percentile * len(waits) // 100) for percentile in (50, 95, 100))
        yield queue, hour, len(group), len(group) - len(waits), *(
            waits[rank - 1] if waits else None for rank in ranks
        )


@report
def host_graph(t):
    links_by_edge = group_by(t.links, lambda link: tuple(map(urls.host, link)))
    n_out = Counter(source for source, _ in t.host_edges)
    n_in = Counter(target for _, target in t.host_edges)
    for source, target in t.host_edges:
        pages = [page for page, _ in links_by_edge[source, target]]
        yield source, target, len(pages), len(set(pages)), (
            target,
            source,
        ) in t.host_edges, n_out[source], n_in[target]


def find_similar_pairs(
    sets: dict[str, set], min_shared: int, min_jaccard: float
) -> Iterable[tuple]:
    for left, right in combinations(sorted(sets), 2):
        n_shared = len(sets[left] & sets[right])
        if (
            n_shared >= min_shared
            and (jaccard := n_shared / len(sets[left] | sets[right])) >= min_jaccard
        ):
            yield left, right, n_shared, jaccard


@report
def related_hosts(t):
    in_edges = group_by(t.host_edges, lambda edge: edge[1])
    return find_similar_pairs(
        {host: {source for source, _ in edges} for host, edges in in_edges.items()},
        3,
        0.25,
    )


@report
def approx_mirror_hosts(t):
    paths = {
        host: {(p.path, p.query) for p in map(urls.parse, host_urls)}
        for host, host_urls in candidate_urls_by_host(t).items()
    }
    return find_similar_pairs(
        {
            host: host_paths
            for host, host_paths in paths.items()
            if len(host_paths) >= 10
        },
        1,
        0.7,
    )


@report
def crawl_trap_patterns(t):
    for host, host_urls in candidate_urls_by_host(t).items():
        for pattern, matches in group_by(
            host_urls, lambda url: re.sub("[0-9]+", "{n}", urls.parse(url).path)
        ).items():
            if len(matches) >= 20 and 4 * len(matches) >= len(host_urls):
                yield host, pattern, len(matches), len(matches) / len(host_urls), min(
                    matches
                )


@report
def stream_metrics(t):
    for start, events in group_by(
        get_on_time_events(t), lambda event: floor_timestamp(event.ts, 5 * SECOND)
    ).items():
        n_fetched = sum(
            event.op == "fetch" and event.status_code == 200 for event in events
        )
        errors = [
            count_failures(e for e in events if e.op == op)
            for op in ("fetch", "robots", "upload", "download")
        ]
        link_counts = [
            event.n_links or 0 for event in events if event.op == "parse" and event.ok
        ]
        yield start, n_fetched, *errors, len(link_counts), sum(link_counts)


@report
def stream_queue_depth(t):
    for queue, events in group_by(
        deduplicate(t.queue_events, "event_id"), lambda event: event.queue_name
    ).items():
        pushes, pops = [event for event in events if event.delta > 0], Counter(
            e.entry_id for e in events if e.delta < 0
        )
        pending = [push for push in pushes if push.entry_id not in pops]
        oldest_ts = min((push.ts for push in pending), default=None)
        yield queue, len(pushes), pops.total(), sum(e.delta for e in events), len(
            deduplicate(pending, "entry_id")
        ), oldest_ts


@report
def stream_handoff_lag(t):
    downloads = group_by(get_on_time_events(t, "download"), lambda event: event.url)
    for upload in get_on_time_events(t, "upload"):
        if upload.ok and upload.url is not None:
            lags = (
                download.ts - upload.ts for download in downloads.get(upload.url, [])
            )
            lag_ms = min(
                (
                    lag // MILLISECOND
                    for lag in lags
                    if timedelta() <= lag <= 5 * MINUTE
                ),
                default=None,
            )
            yield upload.event_id, upload.url, lag_ms, lag_ms is None


@report
def stream_host_sessions(t):
    for host, events in group_by_host(get_on_time_events(t, "fetch")).items():
        session_boundaries = [
            i for i in range(1, len(events)) if events[i].ts - events[i - 1].ts > MINUTE
        ]
        for start, stop in pairwise([0, *session_boundaries, len(events)]):
            yield host, events[start].ts, events[
                stop - 1
            ].ts, stop - start, count_failures(events[start:stop])


@report
def stream_error_alerts(t):
    for host, events in group_by_host(get_on_time_events(t, "fetch")).items():
        events_by_minute = group_by(
            events, lambda event: floor_timestamp(event.ts, MINUTE)
        )
        for start in {
            minute - lookback * MINUTE
            for minute in events_by_minute
            for lookback in range(5)
        }:
            window = [
                event
                for offset in range(5)
                for event in events_by_minute.get(start + offset * MINUTE, [])
            ]
            if len(window) >= 10 and 2 * count_failures(window) >= len(window):
                yield host, start, len(window), count_failures(window), sum(
                    e.status_code in (429, 503) for e in window
                )

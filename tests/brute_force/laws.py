"""Property checks for jobs with no single exact result: estimates, models, jitter and race conditions."""

import json
import math
import statistics
from collections import Counter
from collections.abc import Callable
from datetime import UTC, timedelta
from hashlib import md5

import pandas as pd

from tests.brute_force import graphs, jobs, urls
from tests.brute_force.tables import Tables, group_by

PROPERTY_CHECKS: dict[str, Callable[[list[tuple], Tables], None]] = {}


def law(check: Callable) -> Callable:
    PROPERTY_CHECKS[check.__name__] = check
    return check


def area_under_roc(predictions: list[tuple[bool, float]]) -> float:
    df = pd.DataFrame(predictions, columns=["label", "score"])
    n_pos = df.label.sum()
    return (
        (df.score.rank()[df.label].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(df) - n_pos)
    )


def minority_class_count(predictions: list[tuple[bool, float]]) -> int:
    return min(
        sum(label is class_label for label, _ in predictions)
        for class_label in (True, False)
    )


def split_last_day(events: list) -> tuple[list, list]:
    events = list({event.event_id: event for event in events}.values())
    cutoff = max(event.ts for event in events) - timedelta(hours=24) if events else None
    return [e for e in events if e.ts <= cutoff], [e for e in events if e.ts > cutoff]


@law
def approx_seen_filter(rows, t):
    seen = {row.url for row in t.visited}
    assert sorted(url for url, _ in rows) == sorted(
        {candidate.url for candidate in t.candidates} - {""}
    )
    assert all(maybe_seen for url, maybe_seen in rows if url in seen)
    false_positive_flags = [maybe_seen for url, maybe_seen in rows if url not in seen]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 5


@law
def approx_distinct_urls(rows, t):
    with_host = [candidate for candidate in t.candidates if urls.host(candidate.url)]
    url_periods = {
        (c.url, period)
        for c in with_host
        for period in ("all", str(c.found_at.astimezone(UTC).date()))
    }
    exact = Counter((urls.host(url), period) for url, period in url_periods)
    assert sorted(row[:2] for row in rows) == sorted(exact)
    errors = [
        (abs(estimate - exact[host, period]), exact[host, period])
        for host, period, estimate in rows
    ]
    assert all(error <= max(3, 0.15 * n) for error, n in errors)
    assert sum(error > max(2, 0.05 * n) for error, n in errors) <= len(rows) / 100


@law
def approx_latency_quantiles(rows, t):
    timed_events = {
        e.event_id: e
        for e in t.crawl_log
        if e.host is not None and e.duration_ms is not None
    }
    groups = group_by(timed_events.values(), lambda event: (event.host, event.op))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(events)) for key, events in groups.items()
    )
    for host, op, n, *estimates in rows:
        durations = [event.duration_ms for event in groups[host, op]]
        assert estimates == sorted(estimates) and set(estimates) <= set(durations)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert sum(d < estimate for d in durations) <= (q + 0.005) * n + 1
            assert sum(d <= estimate for d in durations) >= (q - 0.005) * n - 1


@law
def approx_top_targets(rows, t):
    exact = Counter(candidate.url for candidate in t.candidates if candidate.url)
    tolerance = exact.total() / 10_000
    top_urls = {url for url, _, _ in rows}
    assert len(rows) == len(top_urls) == min(100, len(exact))
    assert all(
        url in exact and abs(estimate - exact[url]) <= tolerance
        for url, _, estimate in rows
    )
    min_top_count = min((exact[url] for url in top_urls), default=0)
    assert all(
        n <= min_top_count + 2 * tolerance
        for url, n in exact.items()
        if url not in top_urls
    )
    assert [row[1] for row in sorted(rows, key=lambda row: (-row[2], row[0]))] == list(
        range(1, len(rows) + 1)
    )


@law
def retry_backoff(rows, t):
    failed = [
        (r.url, r.attempt)
        for responses in t.captures.values()
        for r in responses
        if r.status_code != 200
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in failed if key[1] >= 0
    )
    totals, jitter_buckets = Counter(), Counter()
    for url, attempt, base_ms, total_base_ms, wait_ms, total_wait_ms in sorted(rows):
        totals.update({(url, "base"): base_ms, (url, "wait"): wait_ms})
        jitter_buckets[8 * (wait_ms - base_ms) // base_ms] += 1
        assert (
            base_ms == 1000 * 2 ** min(attempt, 5)
            and base_ms <= wait_ms < 1.5 * base_ms
        )
        assert (total_base_ms, total_wait_ms) == (
            totals[url, "base"],
            totals[url, "wait"],
        )
    assert len(rows) < 1000 or all(
        0.18 <= jitter_buckets[bucket] / len(rows) <= 0.32 for bucket in range(4)
    )


@law
def parse_with(rows, t):
    pages = {page.page_id: page.html for page in t.pages}
    assert sorted(row[0] for row in rows) == sorted(pages)
    for page_id, failed, text, links, error in rows:
        html = pages[page_id] or ""
        if "</html>" not in html:
            assert (failed, text, links) == (True, None, []) and error
            continue
        start = html.find("<title>")
        end = html.find("</title>", start) if start >= 0 else -1
        assert (failed, text, error) == (
            False,
            html[start + 7 : end] if end >= 0 else "",
            None,
        )
        expected = []
        while '"' in (html := html.partition('href="')[2]):
            link, _, html = html.partition('"')
            expected.append(link)
        assert links == expected


@law
def write_crawl_records(rows, t):
    def build_target(row) -> dict:
        return {"ID": row.url, "URL": row.url, "Depth": row.depth}

    expected = [
        ("frontier", item.url, item.depth, None, build_target(item))
        for item in t.frontier
    ]
    for claim in {claim.claim_id: claim for claim in t.claim_checks}.values():
        payload = {
            "url": claim.url,
            "s3_key": claim.store_key,
            "depth": claim.depth,
            "saved_at": "",
        }
        expected.append(
            ("parser_queue", claim.url, claim.depth, claim.store_key, payload)
        )
    for dead_letter in t.letters:
        timestamp = (
            dead_letter.at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
            if dead_letter.at
            else ""
        )
        payload = {
            "target": build_target(dead_letter),
            "error": dead_letter.reason or "",
            "time": timestamp,
        }
        expected.append(
            (
                "dlq",
                dead_letter.url,
                dead_letter.depth,
                dead_letter.reason or "",
                payload,
            )
        )
    actual = Counter(
        (*row[:4], json.dumps(json.loads(row[4]), sort_keys=True)) for row in rows
    )
    assert actual == Counter(
        (*row[:4], json.dumps(row[4], sort_keys=True)) for row in expected
    )


@law
def stream_admit(rows, t):
    unseen_urls = (
        {candidate.url for candidate in t.candidates}
        - {row.url for row in t.visited}
        - {""}
    )
    assert sorted(row[0] for row in rows) == sorted(unseen_urls)
    assert set(rows) <= {
        (candidate.url, candidate.candidate_id, candidate.depth)
        for candidate in t.candidates
    }


@law
def stream_crawl(rows, t):
    batch = {url: (depth, outcome) for url, depth, outcome, _ in jobs.crawl(t)}
    assert sorted(row[0] for row in rows) == sorted(batch)
    candidates = {(url, 0) for url in t.seeds} | {
        (child, row[1] + 1) for row in rows for child in t.leads_to(row[0])
    }
    for url, depth, outcome in rows:
        assert (
            outcome == batch[url][1]
            and depth >= batch[url][0]
            and (url, depth) in candidates
        )


@law
def host_communities(rows, t):
    community = {host: label for host, label, _, _ in rows}
    assert sorted(row[0] for row in rows) == sorted(graphs.nodes(t.host_edges))
    members = group_by(community, community.get)
    edges = group_by(
        [*t.host_edges, *(edge[::-1] for edge in t.host_edges)],
        lambda edge: community[edge[0]],
    )
    for _, label, n_hosts, internal_share in rows:
        assert (label, n_hosts) == (min(members[label]), len(members[label]))
        assert math.isclose(
            internal_share,
            sum(community[dst] == label for _, dst in edges[label]) / len(edges[label]),
        )
    internal_edges = {
        (a, b) for a, b in t.host_edges if community[a] == community[b]
    } | {(h, h) for h in community}
    assert sorted(graphs.connected_components(internal_edges)) == sorted(
        row[:3] for row in rows
    )
    assert len(rows) < 100 or graphs.modularity(t.host_edges, community) > 0.35


@law
def predict_fetch_failure(rows, t):
    _, test_events = split_last_day(
        [event for event in t.crawl_log if event.op == "fetch"]
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (event.event_id, not event.ok) for event in test_events
    )
    predictions = [row[1:] for row in rows]
    assert all(0 <= p_fail <= 1 for _, p_fail in predictions)
    if minority_class_count(predictions) >= 100:
        assert area_under_roc(predictions) >= 0.74
        assert (
            abs(statistics.mean(p_fail - failed for failed, p_fail in predictions))
            <= 0.04
        )


@law
def predict_fetch_duration(rows, t):
    fetches = [
        e
        for e in t.crawl_log
        if e.op == "fetch" and e.ok and e.duration_ms is not None and e.duration_ms >= 0
    ]
    train_events, test_events = split_last_day(fetches)
    assert sorted(row[:2] for row in rows) == sorted(
        (event.event_id, event.duration_ms) for event in test_events
    )
    assert all(0 <= predicted < math.inf for _, _, predicted in rows)
    if len(rows) >= 1000:
        median = statistics.median(event.duration_ms for event in train_events)
        error = sum(
            abs(math.log1p(predicted) - math.log1p(actual))
            for _, actual, predicted in rows
        )
        assert error <= 0.78 * sum(
            abs(math.log1p(median) - math.log1p(actual)) for _, actual, _ in rows
        )


@law
def detect_soft_404(rows, t):
    labels = {row.put_id: row.soft_404 for row in t.page_labels}
    writes = {w.put_id: w for w in t.page_store}
    assert sorted(row[0] for row in rows) == sorted(writes)
    score_by_body = {}
    for put_id, split, label, score in rows:
        labelled_split = (
            "test" if md5(writes[put_id].url.encode()).hexdigest() < "4" else "train"
        )
        assert (split, label) == (
            labelled_split if put_id in labels else "unlabelled",
            labels.get(put_id),
        )
        assert 0 <= score <= 1 and score == score_by_body.setdefault(
            writes[put_id].body, score
        )
    test_predictions = [row[2:] for row in rows if row[1] == "test"]
    if minority_class_count(test_predictions) >= 20:
        assert area_under_roc(test_predictions) >= 0.88

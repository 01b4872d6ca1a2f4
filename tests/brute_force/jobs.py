"""Expected rows for jobs whose results are deterministic but cannot be expressed in plain SQL."""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import timedelta
from itertools import pairwise

from tests.brute_force import graphs, markup, records, robots, urls
from tests.brute_force.tables import Tables, group_by, targets

EXPECTED: dict[str, Callable[[Tables], Iterable[tuple]]] = {}

MILLISECOND = timedelta(milliseconds=1)
SECRET_PATTERNS = {
    "api_key": r"xk_(?:live|test)_[A-Za-z0-9]{24}",
    "assigned_secret": r'(?ai)(?:token|secret|password) *[=:] *"[!#-~]{8,}"',
    "bearer_token": r"Bearer [A-Za-z0-9]{20,}",
    "url_password": r"://[A-Za-z0-9]+:[A-Za-z0-9]+@",
}


def job(rows: Callable) -> Callable:
    EXPECTED[rows.__name__] = rows
    return rows


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def queued_depths(t: Tables) -> dict[str, int]:
    return {
        url: min(item.depth for item in items)
        for url, items in group_by(t.frontier, lambda i: i.url).items()
    }


def crawl_depths(
    t: Tables,
    candidates: list[tuple[str, int]],
    excluded_urls: set[str],
    cross_domain: bool,
) -> dict[str, int]:
    depths = {}
    for url, depth in candidates:
        if url not in excluded_urls and depth < depths.get(url, depth + 1):
            depths[url] = depth
            candidates.extend(
                (target, depth + 1) for target in t.leads_to(url, cross_domain)
            )
    return depths


def claims_by_target(t: Tables, cross_domain: bool) -> dict[str, list]:
    seen = {row.url for row in t.visited}
    pairs = [
        (target, claim)
        for claim in t.claim_checks
        for target in targets(
            claim.url, t.objects.get(claim.store_key, b""), cross_domain
        )
        if target not in seen
    ]
    return {
        target: [claim for _, claim in group]
        for target, group in group_by(pairs, lambda pair: pair[0]).items()
    }


def schedule(t: Tables, sort_key: Callable) -> Iterable[tuple]:
    allowed = sorted((item for item in t.frontier if t.allows(item.url)), key=sort_key)
    for host, items in group_by(allowed, lambda item: urls.host(item.url)).items():
        delay_ms = robots.delay_ms(t.robots_txt(host))
        free_at = items[0].enqueued_at
        for slot, item in enumerate(items):
            start_at = max(free_at, item.enqueued_at)
            free_at = start_at + delay_ms * MILLISECOND
            yield item.item_id, host, delay_ms, slot, start_at


def linking_pages(t: Tables) -> dict[str, set[str]]:
    return graphs.build_adjacency(
        (dst, src)
        for src, body in t.bodies.items()
        for dst in targets(src, body)
        if dst != src
    )


@job
def fetch_stage(t):
    return [
        (url, depth, urls.host(url), *t.outcome(url))
        for url, depth in queued_depths(t).items()
    ]


@job
def classify_outcomes(t):
    return fetch_stage(t)


@job
def page_manifest(t):
    return [
        (url, key, depth)
        for url, depth, _, outcome, *_, key in fetch_stage(t)
        if outcome == "fetched"
    ]


@job
def dead_letters(t):
    failures = ("fetch_failed", "read_error", "nil_body")
    return [
        (url, depth, reason)
        for url, depth, _, outcome, *_, reason, _ in fetch_stage(t)
        if outcome in failures
    ]


@job
def retry_payoff(t):
    attempt_lists = [
        attempts
        for attempts in map(t.attempts_made, t.captures)
        if attempts and attempts[0].attempt == 0
    ]
    for status, group in group_by(
        attempt_lists, lambda attempts: attempts[0].status_code or 0
    ).items():
        retries = [retry for attempts in group for retry in attempts[1:]]
        n_recovered = sum(retry.status_code == 200 for retry in retries)
        if status != 200:
            yield status, len(group), n_recovered, len(retries), sum(
                retry.duration_ms for retry in retries
            )


@job
def content_type_audit(t):
    final_attempts = [
        attempts[-1] for attempts in map(t.attempts_made, t.captures) if attempts
    ]
    pages = [
        r
        for r in final_attempts
        if r.status_code == 200 and r.error is None and r.body is not None
    ]
    for media_type, responses in group_by(
        pages, lambda r: (r.content_type or "").split(";")[0].strip().lower()
    ).items():
        bodies = [response.body for response in responses]
        n_not_utf8 = sum(
            body.decode(errors="replace").encode() != body for body in bodies
        )
        yield media_type, len(bodies), sum(map(len, bodies)), sum(
            bool(markup.extract_hrefs(b)) for b in bodies
        ), n_not_utf8


@job
def archive_key_conflicts(t):
    for key in t.objects:
        if nested_keys := [other for other in t.objects if other.startswith(key + "/")]:
            yield key, len(nested_keys), min(nested_keys)


@job
def stream_fetch(t):
    return [
        (item.item_id, item.url, item.depth, *t.outcome(item.url))
        for item in t.frontier
    ]


@job
def discover_urls(t):
    return [
        (url, *min((c.depth + 1, c.url) for c in claims))
        for url, claims in claims_by_target(t, False).items()
    ]


@job
def discover_urls_cross_domain(t):
    for url, claims in claims_by_target(t, True).items():
        yield url, min(c.depth for c in claims) + 1, all(
            urls.host(c.url) != urls.host(url) for c in claims
        )


@job
def stream_parse(t):
    for claim in {claim.claim_id: claim for claim in t.claim_checks}.values():
        for url, n_links in Counter(
            targets(claim.url, t.objects.get(claim.store_key, b""), False)
        ).items():
            yield claim.claim_id, url, claim.depth + 1, n_links


@job
def crawl(t):
    depths = crawl_depths(t, [(url, 0) for url in t.seeds], set(), False)
    return [
        (url, depth, t.outcome(url)[0], t.outcome(url)[2])
        for url, depth in depths.items()
    ]


@job
def crawl_cross_domain(t):
    depths = crawl_depths(t, [(url, 0) for url in t.seeds], set(), True)
    return [
        (url, urls.host(url), depth, t.outcome(url)[0]) for url, depth in depths.items()
    ]


@job
def crawl_resume(t):
    queued = queued_depths(t)
    candidates = [(url, depth) for url, depth, _ in discover_urls(t)]
    candidates += [
        (target, depth + 1)
        for url, depth in queued.items()
        for target in t.leads_to(url)
    ]
    discovered = crawl_depths(
        t, candidates, set(queued) | {row.url for row in t.visited}, False
    )
    return [
        (url, depth, t.outcome(url)[0], url in queued)
        for url, depth in (queued | discovered).items()
    ]


@job
def crawl_with_parser(t):
    queue, rows = [(url, 0) for url in t.seeds], {}
    for url, depth in queue:
        if url in rows:
            continue
        outcome = t.outcome(url)[0]
        parse_result = (None, None, None)
        if outcome == "fetched":
            html = t.attempts_made(url)[-1].body.decode(errors="replace")
            parse_result = (True, None, None)
            if "</html>" in html:
                title, hrefs = re.search("(?s)<title>(.*?)</title>", html), re.findall(
                    'href="([^"]*)"', html
                )
                parse_result = (False, title[1] if title else "", len(hrefs))
                resolved = (urls.resolve(url, href) for href in hrefs)
                queue += [
                    (dst, depth + 1)
                    for dst in resolved
                    if dst is not None and urls.host(dst) == urls.host(url)
                ]
        rows[url] = (url, depth, outcome, *parse_result)
    return rows.values()


@job
def record_crawl_events(t):
    events = []
    for url, *_ in crawl(t):
        (outcome, status, *_), host = t.outcome(url), urls.host(url)
        queue_ops = ["frontier_push", "frontier_pop"]
        if outcome != "invalid_url":
            events.append(("robots", host, outcome != "robots_blocked", 0, 0))
        if t.allows(url):
            events.append(
                ("fetch", host, outcome in ("fetched", "read_error"), status or 0, 0)
            )
            queue_ops += (
                ["parser_queue_push", "parser_queue_pop"]
                if outcome == "fetched"
                else ["dlq_push"]
            )
        if outcome == "fetched":
            n_links = {"upload": 0, "download": 0, "parse": len(t.leads_to(url))}
            events += [(op, host, True, 0, n) for op, n in n_links.items()]
        events += [(op, "", True, 0, 0) for op in queue_ops]
    return [
        (*key, len(group), sum(e[4] for e in group))
        for key, group in group_by(events, lambda e: e[:4]).items()
    ]


@job
def refresh_archive(t):
    known_urls = {row.url for row in t.visited} | set(t.bodies)
    for url, body in t.bodies.items():
        (outcome, status, *_), n_captures, n_links = (
            t.outcome(url),
            len(t.history[url]),
            0,
        )
        change = (
            "unchanged"
            if outcome == "fetched"
            else "gone" if status in (404, 410) else "unknown"
        )
        if outcome == "fetched" and t.attempts_made(url)[-1].body != body:
            change = "changed"
            body = t.attempts_made(url)[-1].body
            n_captures = n_captures + 1
            n_links = len(set(t.leads_to(url)) - known_urls)
        yield url, outcome, status, change, n_captures, sha256(body), n_links


@job
def run_frontier(t):
    queue = [
        [item.url, item.depth, 0, None]
        for item in sorted(t.frontier, key=lambda item: item.item_id)
    ]
    seen = {row.url for row in t.visited + t.frontier}
    periods = group_by(
        t.candidates, lambda candidate: candidate.found_at.timestamp() // (6 * 3600)
    )
    for round_no, period in enumerate(sorted(periods), 1):
        for candidate in sorted(
            periods[period], key=lambda candidate: candidate.candidate_id
        ):
            if candidate.url and candidate.url not in seen:
                seen.add(candidate.url)
                queue.append([candidate.url, candidate.depth, round_no, None])
        for entry in [entry for entry in queue if entry[3] is None][:500]:
            entry[3] = round_no
    return [(position, *entry) for position, entry in enumerate(queue, 1)]


@job
def export_sitemaps(t):
    changes = []
    for url, writes in t.history.items():
        loc = "".join(
            chr(byte) if 0x21 <= byte <= 0x7E else f"%{byte:02X}"
            for byte in url.encode()
        )
        revisions = [
            writes[0],
            *(
                write
                for previous, write in pairwise(writes)
                if write.body != previous.body
            ),
        ]
        if urls.is_requestable(url) and t.allows(url) and len(loc) < 2048:
            changes.append((loc, revisions[-1].saved_at.replace(microsecond=0)))
    lastmod = dict(sorted(changes))
    for site, locs in group_by(
        lastmod, lambda loc: f"{loc.split(':')[0].lower()}://{urls.host(loc)}"
    ).items():
        yield from (
            (loc, site, lastmod[loc], index // 50 + 1) for index, loc in enumerate(locs)
        )


@job
def publish_page_objects(t):
    def is_safe_key(key: str) -> bool:
        has_valid_segments = all(
            segment not in ("", ".", "..") and len(segment.encode()) <= 255
            for segment in key.split("/")
        )
        return (
            has_valid_segments
            and len(key.encode()) <= 1024
            and not re.search(r"[\x00-\x1f\x7f]", key)
        )

    folders = {
        key[: slash.start()]
        for key in filter(is_safe_key, t.objects)
        for slash in re.finditer("/", key)
    }
    for key, body in t.objects.items():
        status = (
            "unsafe_key"
            if not is_safe_key(key)
            else "is_folder" if key in folders else "published"
        )
        yield key, status, len(body), sha256(body)


@job
def discover_from_page_table(t):
    stored_urls = {page.url for page in t.pages}
    valid_pages = (
        page for page in t.pages if page.url is not None and page.html is not None
    )
    in_degree = Counter(
        url
        for page in valid_pages
        for url in set(targets(page.url, page.html.encode(), False)) - stored_urls
    )
    return [(url, 1, n_pages) for url, n_pages in in_degree.items()]


@job
def extract_links(t):
    return [
        (url, pos, href)
        for url, body in t.bodies.items()
        for pos, href in enumerate(markup.extract_hrefs(body))
    ]


@job
def resolve_links(t):
    return [
        (url, pos, href, urls.resolve(url, href)) for url, pos, href in extract_links(t)
    ]


@job
def extract_text(t):
    return [(url, markup.extract_full_text(body)) for url, body in t.bodies.items()]


@job
def text_corpus(t):
    pages_by_text = group_by(
        t.bodies, lambda url: markup.extract_visible_text(t.bodies[url])
    )
    return [
        (sha256(text), text, min(pages), len(pages))
        for text, pages in pages_by_text.items()
        if text
    ]


@job
def duplicate_titles(t):
    pages_by_host_title = group_by(
        t.bodies,
        lambda url: (urls.host(url), markup.extract_title(t.bodies[url]).lower()),
    )
    for (host, title), pages in pages_by_host_title.items():
        if host is not None and (len(pages) > 1 or not title):
            yield host, title, len(pages), min(pages)


@job
def secret_scan(t):
    for url, body in t.bodies.items():
        for name, pattern in SECRET_PATTERNS.items():
            if matches := re.findall(pattern, body.decode(errors="replace")):
                yield url, name, len(matches), len(set(matches))


@job
def secret_exposure_spans(t):
    for name, pattern in SECRET_PATTERNS.items():
        matches = [
            (s, w)
            for w in t.writes
            for s in re.findall(pattern, w.body.decode(errors="replace"))
        ]
        for secret, group in group_by(matches, lambda match: match[0]).items():
            writes = [write for _, write in group]
            exposed_urls = {
                write.url for write in writes if write is t.history[write.url][-1]
            }
            n_urls = len({write.url for write in writes})
            yield name, sha256(secret), n_urls, writes[0].saved_at, writes[
                -1
            ].saved_at, len(exposed_urls)


@job
def site_graph(t):
    sources = linking_pages(t)
    out_degree = Counter(
        source for source_urls in sources.values() for source in source_urls
    )
    for url in set(sources) | set(t.bodies):
        n_external = sum(urls.host(source) != urls.host(url) for source in sources[url])
        yield url, len(sources[url]), out_degree[url], n_external, url in t.bodies


@job
def orphan_pages(t):
    sources = linking_pages(t)
    for url in set(t.bodies) - t.seeds:
        if urls.host(url) not in (None, *map(urls.host, sources[url])):
            yield url, urls.host(url), len(sources[url])


@job
def broken_links(t):
    for src, body in t.bodies.items():
        for dst, n_links in Counter(targets(src, body)).items():
            if (
                (attempts := t.attempts_made(dst))
                and attempts[-1].status_code != 200
                and t.allows(dst)
            ):
                yield src, dst, attempts[-1].status_code, attempts[
                    -1
                ].error, n_links, urls.host(src) == urls.host(dst)


@job
def redirect_chains(t):
    n_parents = Counter(target for _, target in t.links)
    for url in t.captures:
        if (attempts := t.attempts_made(url)) and (hops := attempts[-1].redirects):
            chain = [url]
            for hop in hops:
                is_broken = chain[-1] is None or hop is None or hop["location"] is None
                chain.append(
                    None if is_broken else urls.resolve(chain[-1], hop["location"])
                )
            has_loop = any(
                hop_url is not None and chain.count(hop_url) > 1 for hop_url in chain
            )
            is_permanent = all(
                hop is not None and hop["status_code"] in (301, 308) for hop in hops
            )
            yield url, len(hops), chain[-1], has_loop, is_permanent, n_parents[url]


@job
def anchor_texts(t):
    anchors = {
        (src, urls.resolve(src, href), text.lower())
        for src, body in t.bodies.items()
        for hrefs, text in markup.extract_anchors(body)
        for href in hrefs
    }
    n_pages = Counter(
        (dst, text) for src, dst, text in anchors if text and dst not in (None, src)
    )
    for dst, ranked in group_by(
        sorted(n_pages, key=lambda anchor: (-n_pages[anchor], anchor)),
        lambda anchor: anchor[0],
    ).items():
        yield from (
            (dst, rank, anchor[1], n_pages[anchor])
            for rank, anchor in enumerate(ranked[:3], 1)
        )


@job
def link_changes(t):
    for url, writes in t.history.items():
        for old, new in pairwise(writes):
            old_targets = set(targets(url, old.body))
            new_targets = set(targets(url, new.body))
            for dst in old_targets ^ new_targets:
                yield new.put_id, dst, url, new.saved_at, (
                    "added" if dst in new_targets else "removed"
                )


@job
def archive_link_replay(t):
    for source in t.writes:
        for dst in set(targets(source.url, source.body)):
            skews = [
                (capture.saved_at - source.saved_at, capture.put_id)
                for capture in t.history.get(dst, [])
            ]
            skew, put_id = min(
                skews, key=lambda s: (abs(s[0]), s[0], -s[1]), default=(None, None)
            )
            yield source.put_id, dst, put_id, (
                None if skew is None else skew // MILLISECOND
            )


@job
def write_pages(t):
    writes = [
        (w.store_key, w.saved_at, False, w.put_id, w.url, w.body) for w in t.page_store
    ] + [
        (
            urls.storage_key(r.url),
            r.started_at + r.duration_ms * MILLISECOND,
            True,
            r.response_id,
            r.url,
            r.body,
        )
        for r in t.responses
        if r.status_code == 200 and r.body is not None and r.error is None
    ]
    for key, saved_at, is_new, _, url, body in map(
        max, group_by(writes, lambda write: write[0]).values()
    ):
        change = (
            "inserted" if key not in t.objects else "replaced" if is_new else "kept"
        )
        yield key, url, saved_at, len(body), sha256(body), change


@job
def robots_rules(t):
    return [
        (host, *rule)
        for host in t.downloads
        for rule in robots.rules(t.robots_txt(host))
    ]


@job
def robots_policy(t):
    for host in t.downloads:
        yield from (
            (host, line_no, agent, *rest)
            for agent, line_no, *rest in robots.policy(t.robots_txt(host))
        )


@job
def robots_filter(t):
    for item in t.frontier:
        if (host := urls.host(item.url)) is not None:
            yield item.item_id, item.url, host, *robots.evaluate_rules(
                t.robots_txt(host), item.url
            )


@job
def robots_change_audit(t):
    for url, writes in t.history.items():
        if (host := urls.host(url)) is not None:
            allowed, line_no = robots.evaluate_rules(t.robots_txt(host, -1), url)
            if allowed != t.allows(url):
                yield url, host, allowed, line_no, len(writes)


@job
def host_delays(t):
    for host, n_urls in Counter(map(urls.host, queued_depths(t))).items():
        if host is not None:
            body = t.robots_txt(host)
            yield host, robots.crawl_delay_ms(body), robots.delay_ms(body), n_urls, (
                n_urls - 1
            ) * robots.delay_ms(body)


@job
def politeness_slots(t):
    return schedule(
        t, lambda item: (item.enqueued_at, item.depth, item.url, item.item_id)
    )


@job
def stream_politeness(t):
    return [
        (item_id, host, start_at)
        for item_id, host, _, _, start_at in schedule(t, lambda item: item.item_id)
    ]


@job
def politeness_audit(t):
    fetches = {
        (e.ts, e.event_id, e.host, e.node)
        for e in t.crawl_log
        if e.op == "fetch" and e.host is not None
    }
    for host, events in group_by(sorted(fetches), lambda event: event[2]).items():
        delay_ms = robots.delay_ms(t.robots_txt(host))
        gaps = [
            ((b[0] - a[0]) // MILLISECOND, a[3] != b[3]) for a, b in pairwise(events)
        ]
        violations = [
            is_cross_node for gap_ms, is_cross_node in gaps if gap_ms < delay_ms
        ]
        yield host, delay_ms, len(events), len(violations), sum(violations), (
            min(gaps)[0] if gaps else None
        )


@job
def read_crawl_records(t):
    return [
        (line.line_id, line.queue_name, *records.record(line.queue_name, line.payload))
        for line in t.queue_dump
    ]


@job
def dead_letter_triage(t):
    for key, failures in group_by(
        t.letters, lambda failure: (urls.host(failure.url) or "", failure.cause)
    ).items():
        timestamps = [failure.at for failure in failures if failure.at]
        n_urls = len({failure.url for failure in failures})
        yield *key, len(failures), n_urls, min(timestamps, default=None), max(
            timestamps, default=None
        )


@job
def dead_letter_replay(t):
    queued = queued_depths(t)
    for url, (*earlier, latest) in group_by(
        t.letters, lambda failure: failure.url
    ).items():
        is_transient = re.fullmatch(
            "transport|store_failed|nil_body|http_429|http_5..", latest.cause
        )
        is_archived = any(
            latest.at is None or write.saved_at > latest.at
            for write in t.history.get(url, [])
        )
        if (
            is_transient
            and urls.is_requestable(url)
            and url not in queued
            and not is_archived
        ):
            yield url, latest.depth, latest.cause, len(earlier) + 1


@job
def lost_url_recovery(t):
    depths = {row.url: row.depth or 0 for row in t.visited}
    for url in (
        set(depths)
        - set(queued_depths(t))
        - set(t.history)
        - {failure.url for failure in t.letters}
    ):
        if t.allows(url):
            yield url, "refetch", depths[url], None
    parse_events = group_by(
        (event for event in t.crawl_log if event.op == "parse" and event.ok),
        lambda event: event.url,
    )
    for url in set(t.history) - {claim.url for claim in t.claim_checks}:
        if all(
            event.ts < t.history[url][-1].saved_at
            for event in parse_events.get(url, [])
        ):
            yield url, "reparse", depths.get(url, 0), t.history[url][-1].store_key


@job
def url_variant_groups(t):
    n_candidates = Counter(
        url
        for _, url in {
            (candidate.candidate_id, candidate.url) for candidate in t.candidates
        }
    )
    for canonical, variants in group_by(
        filter(urls.is_requestable, n_candidates), urls.canonical
    ).items():
        if len(variants) > 1:
            yield canonical, len(variants), min(
                variants, key=lambda url: (-n_candidates[url], url)
            )


@job
def page_rank(t):
    return graphs.page_rank(
        {
            (a, b)
            for a, b in t.links
            if a != b and all(re.match("https?://", u) for u in (a, b))
        }
    )


@job
def host_hubs_authorities(t):
    return graphs.hubs_and_authorities(t.host_edges)


@job
def host_components(t):
    return graphs.connected_components(t.host_edges)


@job
def host_strong_components(t):
    return graphs.strong_components(t.host_edges)


@job
def click_depth(t):
    edges = {
        (a, b) for a, b in t.links if urls.host(a) and urls.host(a) == urls.host(b)
    }
    home_pages = [
        url
        for url in graphs.nodes(edges)
        if urls.parse(url).path in ("", "/") and not set(url) & set("?#")
    ]
    depths = graphs.shortest_distances(home_pages, graphs.build_adjacency(edges))
    sources = graphs.build_adjacency(e[::-1] for e in edges)
    for url in graphs.nodes(edges):
        predecessors = [
            source
            for source in sources[url]
            if url in depths and depths.get(source) == depths[url] - 1
        ]
        yield url, urls.host(url), depths.get(url), min(predecessors, default=None)

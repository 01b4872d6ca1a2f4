"""A small edge-case crawl dataset: nulls, duplicates, timestamp ties, malformed URLs and a hot host with a third of the rows.

All data is synthetic, including the corrupted text and the credentials.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.brute_force import urls
from tests.helpers import at, write_tables

SMALL_HOSTS = [
    "a.test",
    "A.test",
    "a.test:443",
    "b.test",
    "c.test",
    "d.test",
    "intra",
    "[::1]:80",
    "ü.test",
]
HOSTS = ["hot.test"] * 5 + SMALL_HOSTS
PATHS = [
    "",
    "/",
    "/",
    "/index.html",
    "/p",
    "/p/",
    "/p/ok",
    "/für",
    "/f%C3%BCr",
    "/a.pdf",
    "/s?q=1&utm_x=2",
    "/p#top",
]
EDGE_CASE_URLS = [
    "",
    " ",
    "mailto:x@a.test",
    "http://a.test:x/",
    "http://a.test/%zz",
    "a.test/x",
    "://",
    "http://a.test/\n",
]
HREFS = [
    "",
    "#",
    "..",
    "../p",
    "./ok",
    "?q=1",
    "/p",
    "/für",
    "/a b",
    "/%zz",
    "//b.test/",
    "/c/1",
    "/c/2",
    "2",
    "p/",
]
SNIPPETS = [
    "<title> Ä &amp; b </title>",
    "<TITLE>same</TITLE>",
    "<script>'<a href=/hidden>'</script>",
    "<!-- <a href=/comment> -->",
    "a < b&nbsp;\r\n",
    "not found",
    'PASSWORD = "made-up-value"',
    "Bearer madeupmadeupmadeup0001 xk_test_madeupmadeupmadeupmadeup",
    "http://user:madeup@a.test/",
]
ROBOTS_LINES = [
    *[
        "User-agent: *",
        "user-AGENT: CrawlFrame",
        "User-agent: crawl",
        "User-agent: crawlframe-images",
        "User-agent:",
    ],
    *[
        "Disallow: /p",
        "Allow: /p",
        "Allow: /p/ok$",
        "Disallow: /*.pdf$",
        "Disallow: /für # why",
        "Disallow:",
        "junk",
    ],
    *[
        "Crawl-delay: 2.5009",
        "Crawl-delay: 0.1",
        "Crawl-delay: soon",
        "Sitemap: https://a.test/map.xml",
    ],
]
QUEUES = ["frontier", "parser_queue", "dlq", "dlq", "DLQ"]
REASONS = [
    "non-200 status code: 503",
    "non-200 status code: 404",
    "Nil Body Response",
    "timeout",
    "",
    None,
    7,
]
TIMESTAMPS = [
    "2025-03-03T00:00:10Z",
    "2025-03-03T05:30:20.5+05:30",
    "2025-02-30T00:00:00Z",
    "2025-03-03",
    "",
    None,
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables into `folder`."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_url() -> str:
        return f"{choice(['https', 'https', 'https', 'http', 'HTTPS'])}://{choice(HOSTS)}{choice(PATHS)}"

    url_pool = [generate_url() for _ in range(40)] + ["https://hot.test/"] * 15

    def sample_url() -> str:
        return choice(EDGE_CASE_URLS) if rng.random() < 0.08 else choice(url_pool)

    def nullable(value):
        return None if rng.random() < 0.1 else value

    def random_ts(span_s: int = 30) -> datetime:
        return at(rng.randrange(span_s) + choice([0, 0, 0, 0.0005, 0.25]))

    def random_saved_at() -> datetime:
        return random_ts() - timedelta(days=choice([0, 0, 7]))

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def generate_body() -> bytes:
        anchors = [
            f'<a href="{choice([*HREFS, *url_pool[:20]])}">{choice(["Home", "HOME", " ", "x"])}</a>'
            for _ in range(5)
        ]
        html = "".join(rng.sample(anchors + SNIPPETS, 7)).encode()
        return html + choice([b"", b"</html>", b"\xff\xed\xa0", b"<a href='"])

    bodies = [generate_body() for _ in range(25)] + [b""]

    def make_payload(queue: str) -> str:
        target = {
            "ID": "x",
            "URL": nullable(choice([sample_url(), generate_url()])),
            "Depth": choice([0, 1, 2, 3, None, "3", 2.5, 2**31]),
        }
        record = {
            "parser_queue": {
                "url": sample_url(),
                "s3_key": choice(["k", 1]),
                "depth": target["Depth"],
                "saved_at": choice(TIMESTAMPS),
            },
            "dlq": {
                "target": target,
                "error": choice(REASONS),
                "time": choice(TIMESTAMPS),
            },
        }.get(queue, target)
        line = json.dumps(record, ensure_ascii=choice([True, False]))
        return choice(
            [line] * 12
            + [line[:-3], line + "}", line.replace('"', "'"), f"[{line}]", ""]
        )

    def make_response(row_id: int) -> tuple:
        redirects = [
            nullable(
                {
                    "status_code": choice([301, 302, None]),
                    "location": nullable(choice(HREFS)),
                }
            )
            for _ in range(3)
        ]
        http_fields = (
            choice([200] * 5 + [404, 503, None]),
            nullable("text/html"),
            nullable(redirects[: rng.randrange(4)]),
        )
        attempt = choice([0, 0, 0, 1, 1, 2, 3, 70, -1])
        error = choice([None] * 9 + ["reset"])
        return (
            row_id,
            sample_url(),
            attempt,
            random_ts(),
            choice([0, 1000, 2500]),
            *http_fields,
            nullable(choice(bodies)),
            error,
        )

    def make_crawl_event(row_id: int) -> tuple:
        ts = rng.randrange(0, 900, 10)
        op = choice(
            ["robots", "fetch", "fetch", "fetch", "upload", "download", "parse"]
        )
        ts += choice([0, 0, 0, 90_000])
        timestamps = at(ts), at(ts + choice([0, 1, 1, 1, 600, 601, -3000]))
        details = (
            choice([200, 429, 503, None]),
            nullable("network"),
            nullable(choice([0, 5, 6, 20_000])),
            nullable(choice([0, 3])),
        )
        return (
            row_id,
            *timestamps,
            choice(["n1", "n2"]),
            nullable(choice(HOSTS)),
            nullable(sample_url()),
            op,
            rng.random() < 0.35,
            *details,
        )

    def make_robots_file(row_id: int) -> tuple:
        body = choice(["", "\ufeff"]) + choice(["\n", "\r", "\r\n"]).join(
            rng.choices(ROBOTS_LINES, k=12)
        )
        return (
            row_id,
            choice(HOSTS),
            random_ts(3),
            choice([200] * 6 + [503, None]),
            nullable(body),
        )

    def make_claim_check(row_id: int) -> tuple:
        return (
            row_id,
            (url := sample_url()),
            urls.storage_key(url),
            choice([0, 3, 6]),
            random_ts(),
        )

    def make_queue_event(row_id: int) -> tuple:
        return (
            row_id,
            random_ts(),
            choice(QUEUES),
            rng.randrange(12),
            choice([1, 1, -1, 0, 2]),
        )

    frontier_urls = [sample_url() for _ in range(30)] + [
        "HTTP://new.test/",
        "https://new.test/",
        *EDGE_CASE_URLS,
    ]
    candidate_urls = [sample_url() for _ in range(150)] + [
        f"https://{h}/c/{n}" for h in ("hot.test", "m.test") for n in range(40)
    ]
    candidate_rows = [
        (n, url, rng.randrange(5), nullable(sample_url()), random_ts(200_000))
        for n, url in enumerate(candidate_urls)
    ]
    # Add cases that random sampling rarely produces: a link to a failed URL, from a page that robots.txt later
    # disallows and whose storage key is a directory prefix of another key.
    stored_pages = [(sample_url(), choice(bodies)) for _ in range(90)]
    stored_pages += [
        ("https://e.test/p", b"<a href=/gone><a href=gone#x>"),
        ("https://e.test/p/q", b""),
    ]
    failed_response = (
        150,
        "https://e.test/gone",
        0,
        at(0),
        1,
        None,
        None,
        None,
        None,
        "timeout",
    )
    disallow_robots_rows = [
        (25, "e.test", at(0), 404, None),
        (26, "e.test", at(0), 200, "User-agent: *\nDisallow: /p$"),
    ]
    return write_tables(
        folder,
        start_urls=[
            (n, nullable(",".join(sample_url() for _ in range(3)))) for n in range(5)
        ],
        candidates=with_duplicates(candidate_rows),
        visited=[
            (url, nullable(rng.randrange(4)))
            for url in sorted(
                {choice([sample_url(), generate_url()]) for _ in range(20)}
            )
        ],
        frontier=[
            (n, url, choice([0, 1, 2, 7]), random_ts(10))
            for n, url in enumerate(frontier_urls)
        ],
        robots_files=[make_robots_file(n) for n in range(25)] + disallow_robots_rows,
        responses=with_duplicates(
            [make_response(n) for n in range(150)] + [failed_response]
        ),
        page_store=[
            (n, urls.storage_key(url), url, random_saved_at(), body)
            for n, (url, body) in enumerate(stored_pages)
        ],
        page_labels=[(n, n % 3 == 0) for n in range(50, 100)],
        claim_checks=with_duplicates([make_claim_check(n) for n in range(25)]),
        queue_dump=[
            (n, queue, make_payload(queue))
            for n, queue in enumerate(rng.choices(QUEUES, k=200))
        ],
        crawl_log=with_duplicates([make_crawl_event(n) for n in range(900)]),
        queue_events=with_duplicates([make_queue_event(n) for n in range(90)]),
        pages=[
            (
                n,
                nullable(sample_url()),
                nullable(choice(bodies).decode(errors="replace")),
            )
            for n in range(30)
        ],
    )

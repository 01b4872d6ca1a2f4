"""A fake site, served either from captured responses or by a transport that logs its requests."""

import json
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from crawlframe.plans.web import CapturedWeb
from crawlframe.sources.http import Response, Request
from tests.helpers import at, make_df

HOME = "https://a.test/"
ROBOTS = "User-agent: *\nDisallow: /private\nCrawl-delay: 2"
LINKS = {
    HOME: ["next", "index.html", "/private", "/gone", "https://b.test/", "#top"],
    f"{HOME}index.html": ["/deep"],
    f"{HOME}next": ["/", "next"],
    f"{HOME}deep": [],
    f"{HOME}private": ["/secret"],
}
BODIES = {
    url: "".join(f"<a href='{href}'>" for href in hrefs).encode() + b"\xff"
    for url, hrefs in LINKS.items()
}

# Two of these pages share an archive key, and `deep` is discovered only if each is parsed from its own body.
EXPECTED_OUTCOMES = [
    (HOME, 0, "fetched"),
    (f"{HOME}index.html", 1, "fetched"),
    (f"{HOME}next", 1, "fetched"),
    (f"{HOME}private", 1, "robots_blocked"),
    (f"{HOME}gone", 1, "fetch_failed"),
    (f"{HOME}deep", 2, "fetched"),
]
FETCHED_URLS = [url for url, _, outcome in EXPECTED_OUTCOMES if outcome == "fetched"]


def make_captured_site(
    spark: SparkSession, bodies: dict[str, bytes] = BODIES
) -> CapturedWeb:
    responses = [
        (n, url, 0, at(0), 1, 200, None, None, body, None)
        for n, (url, body) in enumerate(bodies.items())
    ]
    return CapturedWeb(
        make_df(spark, "responses", responses * 2),
        make_df(spark, "robots_files", [(1, "a.test", at(0), 200, ROBOTS)]),
    )


@dataclass
class LoggingTransport:
    """Fake transport that serves the site inside Spark tasks and logs each request to its own file in `folder`."""

    folder: Path

    def __call__(self, request: Request) -> Response:
        (self.folder / f"{uuid4().hex}.request").write_text(json.dumps(request))
        if request.url == f"{HOME}robots.txt":
            return Response(200, ROBOTS.encode())
        if "unreachable" in request.url:
            raise ConnectionError("refused")
        return (
            Response(200, BODIES[request.url])
            if request.url in BODIES
            else Response(503)
        )

    def requests(self) -> list[Request]:
        return sorted(
            Request(*json.loads(path.read_text()))
            for path in self.folder.glob("*.request")
        )

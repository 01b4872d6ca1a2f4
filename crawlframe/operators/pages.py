"""Extract links and text from archived pages.

The archive is a log of writes `(put_id, store_key, url, saved_at, body)`. Bodies account for most of its size, so
they are parsed in the scan stage and only the extracted values are shuffled to find the latest write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    expr,
    length,
    sha2,
    struct,
)

from crawlframe.functions import markup, urls
from crawlframe.functions.sql import evaluate_once
from crawlframe.operators.skew import skew_join

WRITE_ORDER = ("saved_at", "put_id")


def get_latest_writes(writes: DataFrame, key: str, /, **columns: Column) -> DataFrame:
    """Return the named expressions evaluated on the latest write for each `key`."""
    payload = struct(*(column.alias(name) for name, column in columns.items()))
    extracted = writes.select(
        key, struct(*WRITE_ORDER).alias("written"), payload.alias("payload")
    )
    return (
        extracted.groupBy(key)
        .agg(expr("max_by(payload, written) AS payload"))
        .select(key, "payload.*")
    )


def body_sha256() -> Column:
    """Return the SHA-256 digest of `body` as lowercase hex."""
    return sha2("body", 256)


def with_targets(pages: DataFrame) -> DataFrame:
    """Replace `body` with `targets`, its distinct link URLs resolved against `url`."""
    return _hrefs_to_targets(
        pages.withColumn("hrefs", markup.extract_hrefs("body")).drop("body")
    )


def extract_links(writes: DataFrame) -> DataFrame:
    """Return `(url, pos, href)` for every anchor link in each URL's latest body, in document order."""
    return get_latest_writes(
        writes, "url", hrefs=markup.extract_hrefs("body")
    ).selectExpr("url", "posexplode(hrefs) AS (pos, href)")


def extract_text(writes: DataFrame) -> DataFrame:
    """Return `(url, text)` with the full text of each URL's latest body, including scripts and styles."""
    return get_latest_writes(writes, "url", text=markup.extract_full_text("body"))


def resolve_links(writes: DataFrame) -> DataFrame:
    """Build the edge table `(src_url, pos, href, dst_url)`; `dst_url` is null for an unresolvable link."""
    return (
        get_latest_writes(writes, "url", hrefs=markup.extract_hrefs("body"))
        .withColumn("targets", urls.resolve_all("url", "hrefs"))
        .selectExpr(
            "url AS src_url", "posexplode(arrays_zip(hrefs, targets)) AS (pos, link)"
        )
        .selectExpr("src_url", "pos", "link.hrefs AS href", "link.targets AS dst_url")
    )


def get_current_targets(writes: DataFrame) -> DataFrame:
    """Return `(url, targets)` from the latest body of each archived URL."""
    return _hrefs_to_targets(
        get_latest_writes(writes, "url", hrefs=markup.extract_hrefs("body"))
    )


def load_pages(claim_checks: DataFrame, writes: DataFrame) -> DataFrame:
    """Join claim checks to stored objects on `store_key`, with status `loaded`, `overwritten` or `download_error`."""
    stored_objects = get_latest_writes(
        writes,
        "store_key",
        owner=col("url"),
        n_bytes=length("body").cast("long"),
        body_sha256=body_sha256(),
    )
    claim_columns = ["claim_id", "url", "store_key", "depth"]
    status = "CASE WHEN owner IS NULL THEN 'download_error' WHEN owner = url THEN 'loaded' ELSE 'overwritten' END"
    return skew_join(
        claim_checks.select(*claim_columns).distinct(),
        stored_objects,
        "store_key",
        "left",
    ).selectExpr(*claim_columns, f"{status} AS status", "n_bytes", "body_sha256")


def _hrefs_to_targets(pages: DataFrame) -> DataFrame:
    targets = array_compact(array_distinct(urls.resolve_all("url", "hrefs")))
    return evaluate_once(pages, targets=targets).drop("hrefs")

"""Derive validity, host, crawl scope and storage key from URLs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from crawlframe.functions import urls
from crawlframe.functions.sql import evaluate_once


def with_host(df: DataFrame) -> DataFrame:
    """Add the `host` of `url`: empty if the URL has no host, null if it is invalid."""
    return evaluate_once(df, host=urls.host("url"))


def filter_urls_with_host(df: DataFrame) -> DataFrame:
    """Keep rows whose `url` is valid and has a host, and add the `host` column."""
    return with_host(df).where("host != ''")


def filter_requestable_urls(df: DataFrame) -> DataFrame:
    """Keep rows whose `url` an HTTP client can request, and add the `host` column."""
    return filter_urls_with_host(df.where(urls.has_http_scheme("url")))


def validate_urls(df: DataFrame) -> DataFrame:
    """Return each distinct `url` with `is_valid`, `scheme` and `host`."""
    parsed = with_host(df.select("url").distinct()).withColumn(
        "scheme", urls.scheme("url")
    )
    return parsed.selectExpr("url", "host IS NOT NULL AS is_valid", "scheme", "host")


def scope_links(links: DataFrame) -> DataFrame:
    """Flag whether each link from `parent_url` to `url` is in scope for same-host and cross-domain crawls."""
    is_followable = "src_host IS NOT NULL AND dst_host IS NOT NULL AND url != ''"
    return evaluate_once(
        links, src_host=urls.host("parent_url"), dst_host=urls.host("url")
    ).selectExpr(
        "*",
        f"{is_followable} AND src_host = dst_host AS keep_same_host",
        f"{is_followable} AS keep_cross_domain",
    )


def storage_keys(df: DataFrame) -> DataFrame:
    """Return each distinct non-empty `url` with its storage key and the number of URLs sharing that key."""
    keyed_urls = (
        df.where("url != ''")
        .select("url")
        .distinct()
        .withColumn("store_key", urls.storage_key("url"))
    )
    # Window partitions have at most 12 rows: URLs sharing a key differ only in scheme prefix and folder suffix.
    return keyed_urls.withColumn(
        "n_sharing", count("*").over(Window.partitionBy("store_key"))
    )

"""Site audits based on the links in current archived pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lower

from crawlframe.functions import markup, urls
from crawlframe.operators.addresses import with_host
from crawlframe.operators.attempts import settle_attempts
from crawlframe.operators.frontier import parse_seed_urls, unseen
from crawlframe.operators.pages import (
    get_current_targets,
    get_latest_writes,
    resolve_links,
)
from crawlframe.operators.robots import apply_robots
from crawlframe.operators.skew import skew_join


def site_graph(writes: DataFrame) -> DataFrame:
    """Compute in-degree, out-degree and external in-degree for each archived or linked URL, excluding self-links."""
    # Each page emits a row for itself and one for each target, so one aggregation computes all degrees.
    endpoints = (
        get_current_targets(writes)
        .select(
            "url",
            urls.host("url").alias("host"),
            expr("array_remove(targets, url) AS targets"),
        )
        .selectExpr(
            "host",
            "size(targets) AS n_targets",
            "posexplode(array_prepend(targets, url)) AS (pos, url)",
        )
        .withColumn("is_external", ~urls.host("url").eqNullSafe(col("host")))
    )
    return endpoints.groupBy("url").agg(
        expr("count_if(pos > 0) AS in_degree"),
        expr("sum(if(pos = 0, n_targets, 0)) AS out_degree"),
        expr("count_if(is_external) AS external_in"),
        expr("bool_or(pos = 0) AS is_stored"),
    )


def orphan_pages(writes: DataFrame, seed_lists: DataFrame) -> DataFrame:
    """Find archived pages with no inbound links from other pages on the same host, excluding seed URLs."""
    unlinked = site_graph(writes).where("is_stored AND in_degree = external_in")
    orphans = with_host(unseen(unlinked, parse_seed_urls(seed_lists).distinct())).where(
        "host IS NOT NULL"
    )
    return orphans.selectExpr("url", "host", "external_in AS n_external")


def broken_links(
    writes: DataFrame, responses: DataFrame, policies: DataFrame
) -> DataFrame:
    """Find links whose target is allowed by robots.txt and was requested but never returned status 200."""
    failed_urls = apply_robots(
        settle_attempts(responses).where("NOT succeeded"), policies
    )
    broken_targets = failed_urls.where("allowed").selectExpr(
        "url AS dst_url", "host", "status_code", "error"
    )
    return (
        skew_join(resolve_links(writes), broken_targets, "dst_url")
        .groupBy("src_url", *broken_targets.columns)
        .agg(count("*").alias("n_links"))
        .withColumn("is_internal", urls.host("src_url") == col("host"))
        .drop("host")
    )


def redirect_chains(responses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each redirected URL's final URL, whether its chain loops, and how many pages still link to it."""
    chains = (
        settle_attempts(responses, keep=["redirects"])
        .where("size(redirects) > 0")
        .withColumn("chain", urls.follow_redirects("url", "redirects.location"))
    )
    parent_counts = candidates.groupBy("url").agg(
        count_distinct("parent_url").alias("n_parents")
    )
    return chains.join(parent_counts, "url", "left").selectExpr(
        "url",
        "size(redirects) AS n_hops",
        "element_at(chain, -1) AS final_url",
        "size(array_distinct(array_compact(chain))) < size(array_compact(chain)) AS has_loop",
        "forall(redirects, hop -> coalesce(hop.status_code IN (301, 308), false)) AS is_permanent",
        "coalesce(n_parents, 0) AS n_linking_pages",
    )


def anchor_texts(writes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each URL's `top_n` lowercased anchor texts by number of linking pages, excluding self-links."""
    return (
        get_latest_writes(writes, "url", anchors=markup.extract_anchors("body"))
        .selectExpr("url", "inline(array_distinct(anchors))")
        .where("text != ''")
        .select(
            "url",
            lower("text").alias("anchor"),
            explode(urls.resolve_all("url", "hrefs")).alias("dst_url"),
        )
        .where("dst_url != url")
        .groupBy("dst_url", "anchor")
        .agg(count_distinct("url").alias("n_pages"))
        # Spark applies the `row_number` limit in each task before the shuffle, so popular URLs do not cause skew.
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY dst_url ORDER BY n_pages DESC, anchor) AS anchor_rank",
        )
        .where(f"anchor_rank <= {top_n}")
        .select("dst_url", "anchor_rank", "anchor", "n_pages")
    )

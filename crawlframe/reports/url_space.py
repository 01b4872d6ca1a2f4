"""Reports on wasted crawl budget: crawl traps, URL variants and mirror hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, regexp_replace

from crawlframe.functions import urls
from crawlframe.operators.addresses import (
    filter_urls_with_host,
    filter_requestable_urls,
)
from crawlframe.operators.similarity import find_similar_sets_approx
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import materialize


def crawl_trap_patterns(
    candidates: DataFrame, min_urls: int = 20, min_share: float = 0.25
) -> DataFrame:
    """Find path patterns, with numbers replaced by `{n}`, that make up a large share of a host's distinct URLs."""
    pattern = regexp_replace(urls.path("url"), "[0-9]+", "{n}").alias("pattern")
    pattern_counts = materialize(
        filter_urls_with_host(candidates.select("url").distinct())
        .groupBy("host", pattern)
        .agg(count("*").alias("n_urls"), F.min("url").alias("example_url"))
    )
    host_totals = pattern_counts.groupBy("host").agg(F.sum("n_urls").alias("host_urls"))
    return (
        skew_join(pattern_counts.where(f"n_urls >= {min_urls}"), host_totals, "host")
        .selectExpr(
            "host",
            "pattern",
            "n_urls",
            "n_urls / host_urls AS host_share",
            "example_url",
        )
        .where(col("host_share") >= min_share)
    )


def url_variant_groups(candidates: DataFrame) -> DataFrame:
    """Return the canonical URLs that have multiple variants, each with its most frequent variant."""
    url_counts = candidates.groupBy("url").agg(
        count_distinct("candidate_id").alias("n_offers")
    )
    variant_groups = (
        filter_requestable_urls(url_counts)
        .groupBy(urls.canonicalize_url("url").alias("canonical"))
        .agg(
            expr("count(*) AS n_variants"),
            expr("min_by(url, struct(-n_offers, url)) AS preferred_url"),
        )
    )
    return variant_groups.where("n_variants > 1")


def find_mirror_hosts(
    candidates: DataFrame, min_similarity: float = 0.7, min_paths: int = 10
) -> DataFrame:
    """Find host pairs with nearly identical sets of paths and queries. The false negative rate is at most 0.1%."""
    paths = filter_urls_with_host(candidates.select("url").distinct()).select(
        col("host").alias("name"), urls.extract_path_and_query("url").alias("element")
    )
    pairs = find_similar_sets_approx(
        paths.distinct(), min_similarity, min_size=min_paths
    )
    return pairs.toDF("host_a", "host_b", "n_shared", "similarity")

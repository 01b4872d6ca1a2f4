"""Link graph and URL analysis jobs over all candidate links submitted to the frontier."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe.graph import communities, components, edges, paths, ranking
from crawlframe.reports import sketches, url_space
from crawlframe.sources.scratch import write_table
from crawlframe.sources.tables import read_table


def host_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links into weighted host-to-host edges and flag reciprocal edges."""
    return edges.host_graph(read_table(spark, data_dir, "candidates"))


def related_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs with similar sets of referring hosts."""
    return edges.related_hosts(read_table(spark, data_dir, "candidates"))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every URL in the link graph."""
    page_graph = edges.Graph.of(
        edges.build_page_edges(read_table(spark, data_dir, "candidates"))
    )
    return ranking.page_rank(page_graph).toDF("url", "out_degree", "score")


def host_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hub and authority scores for each host. Hubs make good crawl seeds."""
    return ranking.hubs_and_authorities(_build_host_graph(spark, data_dir)).toDF(
        "host", "hub", "authority"
    )


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's click depth from its site's home page."""
    return paths.click_depth(read_table(spark, data_dir, "candidates"))


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the host graph. Each component needs its own seed URLs."""
    return components.connected_components(_build_host_graph(spark, data_dir)).toDF(
        "host", "component", "n_hosts"
    )


def host_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the host graph and classify each host relative to the largest."""
    return components.strongly_connected_components(
        _build_host_graph(spark, data_dir)
    ).toDF("host", "component", "n_hosts", "role")


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into densely interlinked communities, which reveal topics and link farms."""
    return communities.detect_communities(_build_host_graph(spark, data_dir)).toDF(
        "host", "community", "n_hosts", "internal_share"
    )


def crawl_trap_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unbounded URL patterns, such as calendars, that trap a crawler with no depth limit."""
    return url_space.crawl_trap_patterns(read_table(spark, data_dir, "candidates"))


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variants of the same URL that the visited set does not deduplicate."""
    return url_space.url_variant_groups(read_table(spark, data_dir, "candidates"))


def approx_mirror_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that serve nearly identical sets of paths, to avoid crawling mirrors of the same site."""
    return url_space.find_mirror_hosts(read_table(spark, data_dir, "candidates"))


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per host and day, then estimate each host's distinct URL count."""
    daily_sketches = sketches.build_daily_url_sketches(
        read_table(spark, data_dir, "candidates")
    )
    return sketches.estimate_distinct_urls(write_table(daily_sketches, folder))


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequently linked URLs without keeping a count for every URL."""
    return sketches.estimate_top_targets(read_table(spark, data_dir, "candidates"))


def _build_host_graph(spark: SparkSession, data_dir: str) -> edges.Graph:
    return edges.Graph.of(edges.host_edges(read_table(spark, data_dir, "candidates")))

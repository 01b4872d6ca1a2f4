"""Jobs that extract links and text from pages and run site audits on the results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import custom_parser, discovery, pages
from crawlframe.queries.inputs import policies
from crawlframe.reports import content, links
from crawlframe.sources.scratch import write_table
from crawlframe.sources.tables import read_for_parsing, read_table, read_tables


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all anchor links from each archived page in document order."""
    return pages.extract_links(read_for_parsing(spark, data_dir, "page_store"))


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full text of each archived page, including scripts and styles."""
    return pages.extract_text(read_for_parsing(spark, data_dir, "page_store"))


def resolve_links(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the edge table, resolving each link to an absolute URL without its fragment."""
    return write_table(
        pages.resolve_links(read_for_parsing(spark, data_dir, "page_store")), folder
    )


def parse_with(
    spark: SparkSession,
    data_dir: str,
    parser: custom_parser.Parser = custom_parser.title_and_quoted_hrefs,
) -> DataFrame:
    """Apply a custom parser to the `pages` table, flagging pages that fail to parse."""
    return custom_parser.parse_with(
        read_table(spark, data_dir, "pages").select("page_id", "html"), parser, "html"
    )


def discover_from_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-host URLs that are linked from the `pages` table but missing from it."""
    return discovery.discover_from_pages(
        read_for_parsing(spark, data_dir, "pages").selectExpr("url", "html AS body")
    )


def text_corpus(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the visible text of archived pages as a deduplicated corpus."""
    return write_table(
        content.text_corpus(read_for_parsing(spark, data_dir, "page_store")), folder
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each site for duplicate or missing page titles."""
    return content.duplicate_titles(read_for_parsing(spark, data_dir, "page_store"))


def secret_scan(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, str] = content.SECRET_PATTERNS,
) -> DataFrame:
    """Count exposed keys, tokens and passwords per archived page, without revealing their values."""
    return content.secret_scan(
        read_for_parsing(spark, data_dir, "page_store"), patterns
    )


def secret_exposure_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each leaked secret was exposed in the archive's history, without revealing its value."""
    return content.secret_exposure_spans(
        read_for_parsing(spark, data_dir, "page_store")
    )


def site_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree of every archived or linked URL."""
    return links.site_graph(read_for_parsing(spark, data_dir, "page_store"))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived pages with no inbound links from other pages on the same host."""
    writes = read_for_parsing(spark, data_dir, "page_store")
    return links.orphan_pages(writes, read_table(spark, data_dir, "start_urls"))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List links on archived pages whose targets were requested but could not be fetched."""
    writes = read_for_parsing(spark, data_dir, "page_store")
    return links.broken_links(
        writes, read_table(spark, data_dir, "responses"), policies(spark, data_dir)
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains to their final URLs, flag loops and count the pages linking to each original URL."""
    return links.redirect_chains(
        *read_tables(spark, data_dir, "responses", "candidates")
    )


def anchor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common anchor texts that other pages use to link to each URL."""
    return links.anchor_texts(read_for_parsing(spark, data_dir, "page_store"))

"""Parse stored pages to discover the URLs to crawl next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    col,
    count,
    explode,
    expr,
    lit,
)

from crawlframe.functions import markup, urls
from crawlframe.functions.sql import evaluate_once
from crawlframe.operators.custom_parser import Parser, run_parser
from crawlframe.operators.frontier import unseen
from crawlframe.operators.pages import get_latest_writes, with_targets
from crawlframe.operators.skew import skew_join, prefilter_by_keys


def parse_pages(
    pages: DataFrame, cross_domain: bool, parser: Parser | None = None
) -> DataFrame:
    """Add `targets` (the in-scope links in `body`, including duplicates) and `parse_error`; both null if `body` is.

    A custom `parser` replaces the built-in one and also adds its `text` and its link count as `n_links`.
    Pages that it fails to parse have no targets.
    """
    return _resolve_targets(_extract_hrefs(pages, parser), cross_domain)


def parse_claims(
    claims: DataFrame,
    writes: DataFrame,
    cross_domain: bool,
    by: str = "store_key",
    parser: Parser | None = None,
) -> DataFrame:
    """Like `parse_pages`, but for claim checks joined to the latest `writes` on `by` (storage key or URL).

    Bodies are never shuffled: the required writes are selected using the other columns and parsed in the scan stage,
    once each regardless of how many claims reference them. Links are resolved against the claim's own URL.
    """
    claimed_writes = prefilter_by_keys(writes, claims, by)
    latest_writes = prefilter_by_keys(
        writes,
        get_latest_writes(claimed_writes, by, put_id=col("put_id")),
        by,
        "put_id",
    )
    parsed = _extract_hrefs(latest_writes, parser)
    parsed_columns = {
        name: col(name) for name in parsed.columns if name not in writes.columns
    }
    return _resolve_targets(
        skew_join(claims, get_latest_writes(parsed, by, **parsed_columns), by, "left"),
        cross_domain,
    )


def parse_objects(
    claims: DataFrame,
    objects: DataFrame,
    cross_domain: bool,
    parser: Parser | None = None,
    by: str = "store_key",
) -> DataFrame:
    """Like `parse_claims`, but for a table with one `body` per key or URL and few unreferenced rows."""
    # Force a sort-merge join: based on the compressed page size, Spark would broadcast the links of every batch.
    parsed = (
        _extract_hrefs(objects.select(by, "body"), parser).drop("body").hint("merge")
    )
    return _resolve_targets(skew_join(claims, parsed, by, "left"), cross_domain)


def build_parse_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Return a parse step's output tables by name: counters, plus texts and errors if a custom parser was used."""
    if "text" not in parsed.columns:
        return {"counts": compute_parse_counters(parsed)}
    return {
        "counts": compute_parse_counters(parsed),
        "texts": parsed.where("targets IS NOT NULL AND parse_error IS NULL"),
        "parse_errors": parsed.where("parse_error IS NOT NULL"),
    }


def download_errors(parsed: DataFrame) -> DataFrame:
    """Return `(url, store_key, depth)` for parsed claims whose page is missing from the archive."""
    return parsed.where("targets IS NULL").select("url", "store_key", "depth")


def compute_parse_counters(parsed: DataFrame) -> DataFrame:
    """Count parsed pages, in-scope links (including duplicates) and missing pages as `(counter, value, counted_at)`."""
    return parsed.selectExpr(
        "count_if(targets IS NOT NULL AND parse_error IS NULL) AS pages_parsed",
        "coalesce(sum(array_size(targets)), 0) AS links_found",
        "count_if(targets IS NULL) AS download_errors",
        "current_timestamp() AS counted_at",
    ).unpivot("counted_at", None, "counter", "value")


def get_link_candidates(parsed: DataFrame) -> DataFrame:
    """Return the distinct link targets of the parsed claims, each at its minimum parent depth plus one.

    `parent_url` is the lexicographically smallest parent at that minimum depth. `only_external` is true if no page
    on the target's own host links to it.
    """
    links = parsed.select(
        expr("struct(depth + 1 AS depth, url AS parent_url) AS offer"),
        urls.host("url").alias("parent_host"),
        explode(array_distinct("targets")).alias("target"),
    )
    candidates = links.groupBy(col("target").alias("url")).agg(
        F.min("offer").alias("offer"),
        bool_and(~urls.host("target").eqNullSafe(col("parent_host"))).alias(
            "only_external"
        ),
    )
    return candidates.select("url", "offer.*", "only_external")


def discover_from_pages(pages: DataFrame) -> DataFrame:
    """Return the same-host URLs that a `(url, body)` table links to but does not contain, at depth 1."""
    links = with_targets(pages).select(
        explode(urls.filter_in_scope("url", "targets", False)).alias("url")
    )
    link_counts = links.groupBy("url").agg(
        lit(1).alias("depth"), count("*").alias("n_pages")
    )
    return unseen(link_counts, pages.select("url").distinct())


def _extract_hrefs(pages: DataFrame, parser: Parser | None) -> DataFrame:
    if parser is None:
        return pages.withColumns(
            {"hrefs": markup.extract_hrefs("body"), "parse_error": expr("string(NULL)")}
        )
    result = run_parser(
        lambda content: (None, []) if content is None else parser(content)
    )
    return evaluate_once(pages, result=result).selectExpr(
        *pages.columns,
        *(
            "if(body IS NULL, NULL, result.links) AS hrefs",
            "result.error AS parse_error",
        ),
        *("result.text AS text", "size(result.links) AS n_links"),
    )


def _resolve_targets(pages: DataFrame, cross_domain: bool) -> DataFrame:
    resolved = pages.withColumn("targets", urls.resolve_all("url", "hrefs")).drop(
        "hrefs"
    )
    return evaluate_once(
        resolved, targets=urls.filter_in_scope("url", "targets", cross_domain)
    )

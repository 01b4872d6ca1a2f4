"""Refresh a crawl's archive by recrawling all of its pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    struct,
)

from crawlframe.operators.discovery import parse_pages
from crawlframe.operators.frontier import deduplicate_by_min_depth, unseen
from crawlframe.operators.pages import WRITE_ORDER, body_sha256
from crawlframe.operators.skew import skew_join
from crawlframe.plans.state import CrawlState
from crawlframe.plans.web import Web
from crawlframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_CHANGE_TYPE_SQL = """CASE
    WHEN outcome = 'fetched' THEN if(new_sha256 = old_sha256, 'unchanged', 'changed')
    WHEN status_code IN (404, 410) THEN 'gone'
    ELSE 'unknown' END"""


def refresh_archive(web: Web, state: CrawlState) -> DataFrame:
    """Recrawl every URL in `pages`, store the changed bodies and enqueue their new same-host links.

    Returns the `revisits` table with one row per URL, including its capture count and latest digest as read back
    from `pages`. Pages that no longer exist are listed in `gone_pages`, and earlier writes are retained. A rerun
    finds the stored bodies up to date, so it stores and enqueues nothing.
    """
    with scratch_scope(state.spark):
        archived_df = (
            state.read("pages")
            .groupBy("url")
            .agg(
                max_by(body_sha256(), struct(*WRITE_ORDER)).alias("old_sha256"),
                F.max("saved_at").alias("old_saved_at"),
                F.max("put_id").alias("old_put_id"),
            )
        )
        archived_df, metrics = materialize_with_metrics(
            archived_df, next_put_id="coalesce(max(old_put_id) + 1, 0)"
        )
        compared_df = (
            web.visit(archived_df, f"refresh-after-{state.last_written('revisits')}")
            .withColumn("new_sha256", body_sha256())
            .withColumn("change", expr(_CHANGE_TYPE_SQL))
            .withColumns(
                {
                    "body": expr("if(change = 'changed', body, NULL)"),
                    "saved_at": expr(
                        "greatest(finished_at, old_saved_at + INTERVAL 1 MICROSECOND)"
                    ),
                    "put_id": monotonically_increasing_id() + metrics["next_put_id"],
                }
            )
        )
        visits_df = materialize(parse_pages(compared_df, cross_domain=False))
        changed_df = visits_df.where("change = 'changed'")
        links_df = materialize(_find_new_links(changed_df, archived_df, state))
        link_counts_df = links_df.groupBy(col("page_url").alias("url")).count()
        revisits_df = visits_df.join(link_counts_df, "url", "left").withColumn(
            "n_new_links", expr("coalesce(count, 0)")
        )
        replacement_tables = {
            "revisits": revisits_df,
            "gone_pages": visits_df.where("change = 'gone'"),
        }
        state.enqueue(
            deduplicate_by_min_depth(links_df),
            "link",
            also={"pages": changed_df},
            replace=replacement_tables,
        )
    page_stats_df = (
        state.read("pages")
        .groupBy("url")
        .agg(
            count("*").alias("n_captures"),
            max_by(body_sha256(), struct(*WRITE_ORDER)).alias("body_sha256"),
        )
    )
    return (
        state.read("revisits")
        .join(page_stats_df, "url")
        .select(
            "url",
            "outcome",
            "status_code",
            "change",
            "n_captures",
            "body_sha256",
            "n_new_links",
        )
    )


def _find_new_links(
    changed_df: DataFrame, archived_df: DataFrame, state: CrawlState
) -> DataFrame:
    """Return `(url, page_url, depth)` for links to URLs that are neither archived nor visited."""
    targets_df = changed_df.selectExpr("explode(targets) AS url").distinct()
    new_urls_df = unseen(state.unseen("visited", targets_df), archived_df)
    pages_df, visited_df = state.join_sides(
        "visited", changed_df.select("url", "targets")
    )
    links_df = pages_df.join(visited_df, "url", "left").selectExpr(
        "url AS page_url",
        "coalesce(depth, 0) + 1 AS depth",
        "explode(array_distinct(targets)) AS url",
    )
    return skew_join(links_df, new_urls_df, "url", "left_semi")

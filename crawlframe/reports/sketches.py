"""Approximate aggregations using bounded-size sketches, for tables where exact counts are not worth a shuffle."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, hll_sketch_agg, hll_union_agg, lit

from crawlframe.functions.times import to_utc_date
from crawlframe.operators.addresses import filter_urls_with_host
from crawlframe.reports.metrics import deduplicate_events

_COUNTER_SCHEMA = pa.schema(
    {"url": pa.string(), "credit": pa.int64(), "n_seen": pa.int64()}
)


def build_daily_url_sketches(
    candidates: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Build a HyperLogLog `sketch` of URLs per host and UTC day (by default up to 16 KB, 0.8% standard error)."""
    return (
        filter_urls_with_host(candidates.select("url", "found_at"))
        .groupBy("host", to_utc_date("found_at").alias("day"))
        .agg(hll_sketch_agg("url", log2_registers).alias("sketch"))
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs per host and day, and across all days under the period `all`."""
    overall_sketches = sketches.groupBy("host").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    period_sketches = sketches.selectExpr(
        "host", "string(day) AS period", "sketch"
    ).union(overall_sketches)
    return period_sketches.selectExpr(
        "host", "period", "hll_sketch_estimate(sketch) AS approx_urls"
    )


def estimate_latency_quantiles(crawl_log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 latency per host and operation, with a relative rank error of up to `1 / accuracy`."""
    timed_events = deduplicate_events(
        crawl_log,
        "host IS NOT NULL AND duration_ms IS NOT NULL",
        "host",
        "op",
        "duration_ms",
    )
    summary = timed_events.groupBy("host", "op").agg(
        expr("count(*) AS n"),
        expr(f"percentile_approx(duration_ms, array(0.5, 0.9, 0.99), {accuracy}) AS q"),
    )
    return summary.selectExpr(
        "host", "op", "n", "q[0] AS p50_ms", "q[1] AS p90_ms", "q[2] AS p99_ms"
    )


def estimate_top_targets(
    candidates: DataFrame, top_n: int = 100, n_counters: int = 10_000
) -> DataFrame:
    """Estimate the most frequent candidate URLs, undercounting each by at most `1 / n_counters` of all candidates.

    Each task builds a Misra-Gries summary, so it shuffles `n_counters` rows instead of one per URL.
    Spark's `approx_top_k` would return fewer rows than requested when counts are uniform.
    """
    sketch_partition = partial(_sketch_frequent_urls, max(n_counters, top_n))
    summaries = (
        candidates.where("url != ''")
        .select("url")
        .mapInArrow(sketch_partition, "url string, n_seen bigint")
    )
    top_urls = (
        summaries.groupBy("url")
        .agg(F.sum("n_seen").alias("approx_offers"))
        .orderBy(desc("approx_offers"), "url")
        .limit(top_n)
    )
    return top_urls.selectExpr(
        "url",
        "row_number() OVER (ORDER BY approx_offers DESC, url) AS offer_rank",
        "approx_offers",
    )


def _sketch_frequent_urls(
    n_counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of a partition's URLs.

    `credit` determines which URLs are evicted. `n_seen`, the count since a URL entered the summary, is the more
    accurate frequency estimate.
    """
    counters = _COUNTER_SCHEMA.empty_table()
    for batch in batches:
        batch_urls, counts = pc.value_counts(batch["url"]).flatten()
        combined = pa.concat_tables(
            [counters, pa.table([batch_urls, counts, counts], schema=_COUNTER_SCHEMA)]
        )
        merged = combined.group_by("url", use_threads=False).aggregate(
            [("credit", "sum"), ("n_seen", "sum")]
        )
        merged = merged.sort_by([("credit_sum", "descending"), ("url", "ascending")])
        decrement = (
            merged["credit_sum"][n_counters] if merged.num_rows > n_counters else 0
        )
        top_k = merged.slice(0, n_counters)
        counters = pa.table(
            [
                top_k["url"],
                pc.subtract(top_k["credit_sum"], decrement),
                top_k["n_seen_sum"],
            ],
            schema=_COUNTER_SCHEMA,
        )
    yield from counters.select(["url", "n_seen"]).to_batches()

"""Cost reports for the crawler's fixed policies: retrying every failure, parsing every body and keying by URL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, expr, length

from crawlframe.functions import markup
from crawlframe.functions.sql import ascii_lower
from crawlframe.operators.attempts import get_first_captures, settle_attempts


def retry_payoff(responses: DataFrame) -> DataFrame:
    """Summarize retry successes and costs by the status code of the failed first attempt (0 if none).

    Retrying a status that almost never recovers, typically 404, only adds load on the host.
    """
    first_attempts = get_first_captures(
        responses.where("attempt = 0"), ["status_code", "duration_ms"]
    )
    first_failures = first_attempts.where("NOT status_code <=> 200").selectExpr(
        "url", "coalesce(status_code, 0) AS first_status", "duration_ms AS first_ms"
    )
    return (
        first_failures.join(settle_attempts(responses), "url")
        .groupBy("first_status")
        .agg(
            expr("count(*) AS n_urls"),
            expr("count_if(succeeded) AS n_rescued"),
            expr("sum(n_attempts - 1) AS n_retries"),
            expr("sum(total_ms - first_ms) AS retry_ms"),
        )
    )


def content_type_audit(responses: DataFrame) -> DataFrame:
    """Count fetched pages, bytes, pages with links and non-UTF-8 pages per declared media type.

    Every body is stored and parsed as UTF-8 HTML, so this shows which types are not worth processing and which
    lose characters when decoded.
    """
    metric_cols = {
        "media_type": expr(
            ascii_lower("trim(substring_index(coalesce(content_type, ''), ';', 1))")
        ),
        "n_bytes": length("body"),
        "has_links": array_size(markup.extract_hrefs("body")) > 0,
        "is_utf8": expr("is_valid_utf8(string(body))"),
    }
    final_attempts = settle_attempts(
        responses.withColumns(metric_cols), keep=list(metric_cols)
    )
    return (
        final_attempts.where("succeeded AND error IS NULL AND n_bytes IS NOT NULL")
        .groupBy("media_type")
        .agg(
            expr("count(*) AS n_pages"),
            expr("sum(n_bytes) AS n_bytes"),
            expr("count_if(has_links) AS n_with_links"),
            expr("count_if(NOT is_utf8) AS n_not_utf8"),
        )
    )


def find_key_conflicts(writes: DataFrame) -> DataFrame:
    """Find storage keys that are also directory prefixes, with the count and minimum of the keys nested under each.

    A store backed by a file system cannot hold both `a.test/docs` and `a.test/docs/intro`, so these objects
    would be lost in a plain copy of the bucket to disk.
    """
    keys = writes.select("store_key").distinct()
    segments = keys.selectExpr(
        "store_key AS below", "posexplode(split(store_key, '/')) AS (level, name)"
    ).where("level > 0")
    prefix_counts = segments.groupBy(
        expr("substring_index(below, '/', level) AS store_key")
    ).agg(expr("count(*) AS n_below"), expr("min(below) AS example_key"))
    return prefix_counts.join(keys, "store_key", "left_semi")

"""Content reports for archived pages: visible text, titles and exposed secrets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lower,
    sha2,
)

from crawlframe.functions import markup
from crawlframe.functions.sql import evaluate_once, quote
from crawlframe.operators.addresses import with_host
from crawlframe.operators.pages import get_latest_writes
from crawlframe.operators.skew import skew_join

# Common formats of leaked credentials, as Java regular expressions keyed by name.
SECRET_PATTERNS = {
    "api_key": r"xk_(live|test)_[A-Za-z0-9]{24}",
    "assigned_secret": r'(?i)(token|secret|password) *[=:] *"[!#-~]{8,}"',
    "bearer_token": r"Bearer [A-Za-z0-9]{20,}",
    "url_password": r"://[A-Za-z0-9]+:[A-Za-z0-9]+@",
}


def text_corpus(writes: DataFrame) -> DataFrame:
    """Deduplicate the visible text of current pages, returning each text with its minimum URL and copy count."""
    pages = get_latest_writes(
        writes, "url", text=markup.extract_visible_text("body")
    ).where("text != ''")
    return pages.groupBy(sha2("text", 256).alias("text_sha256")).agg(
        any_value("text").alias("text"),
        F.min("url").alias("url"),
        count("*").alias("n_copies"),
    )


def duplicate_titles(writes: DataFrame) -> DataFrame:
    """Find duplicate and missing titles among each host's current pages. Titles are lowercased."""
    pages = with_host(
        get_latest_writes(writes, "url", title=lower(markup.extract_title("body")))
    ).where("host IS NOT NULL")
    title_counts = pages.groupBy("host", "title").agg(
        count("*").alias("n_pages"), F.min("url").alias("example_url")
    )
    return title_counts.where("n_pages > 1 OR title = ''")


def secret_scan(
    writes: DataFrame, patterns: Mapping[str, str] = SECRET_PATTERNS
) -> DataFrame:
    """Count total and distinct matches per current page and pattern. Matched text is never returned."""
    counts_sql = """transform(findings, finding -> struct(
        finding.pattern AS pattern,
        bigint(size(finding.digests)) AS n_matches,
        bigint(size(array_distinct(finding.digests))) AS n_distinct))"""
    pages = get_latest_writes(
        _with_findings(writes, patterns), "url", counts=expr(counts_sql)
    )
    return pages.selectExpr("url", "inline(counts)")


def secret_exposure_spans(
    writes: DataFrame, patterns: Mapping[str, str] = SECRET_PATTERNS
) -> DataFrame:
    """Return each secret's URL count, first and last seen times, and the number of pages still exposing it.

    Secrets are identified only by their SHA-256.
    """
    occurrences = (
        _with_findings(writes, patterns)
        .selectExpr("url", "saved_at", "put_id", "inline(findings)")
        .withColumn("secret_sha256", explode(array_distinct("digests")))
    )
    latest_writes = get_latest_writes(writes, "url", current_put_id=col("put_id"))
    return (
        skew_join(occurrences, latest_writes, "url")
        .groupBy("pattern", "secret_sha256")
        .agg(
            expr("count(DISTINCT url) AS n_urls"),
            expr("min(saved_at) AS first_seen"),
            expr("max(saved_at) AS last_seen"),
            expr("count_if(put_id = current_put_id) AS n_still_exposed"),
        )
    )


def _with_findings(writes: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Add `findings`: for each pattern that matches the raw body, the digests of all its matches."""
    structs_sql = ", ".join(
        f"""struct({quote(name)} AS pattern,
            transform(regexp_extract_all(source, {quote(regex)}, 0), found -> sha2(found, 256)) AS digests)"""
        for name, regex in patterns.items()
    )
    findings = expr(
        f"filter(array({structs_sql}), finding -> size(finding.digests) > 0)"
    )
    return evaluate_once(
        writes.withColumn("source", markup.decode_html("body")), findings=findings
    )

"""Report on the outcome of a crawl's page uploads to an object store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crawlframe.functions import urls
from crawlframe.operators.outcomes import STORE_FAILED_REASON
from crawlframe.operators.pages import body_sha256
from crawlframe.operators.skew import skew_join
from crawlframe.sources.objects import ObjectStore, load_objects


def build_upload_report(
    claim_checks: DataFrame, dead_letters: DataFrame, store: ObjectStore
) -> DataFrame:
    """Return a `stored` row per claim check and a `store_failed` row per dead letter from a failed upload.

    `object_sha256` is the digest of the object currently at the page's key, regardless of writer, or null if missing.
    """
    stored = claim_checks.selectExpr(
        "url", "depth", "store_key", "'stored' AS outcome", "string(NULL) AS reason"
    )
    failed = dead_letters.where(col("reason") == STORE_FAILED_REASON)
    pages = stored.union(
        failed.select(
            "url", "depth", urls.storage_key("url"), lit("store_failed"), "reason"
        )
    )
    objects = load_objects(pages, store).select(
        "store_key", body_sha256().alias("object_sha256")
    )
    # Force a sort-merge join: Spark estimates the loaded objects' size from their keys and would broadcast them.
    return skew_join(pages, objects.hint("merge"), "store_key").select(
        *pages.columns, "object_sha256"
    )

"""Upload fetched pages to a caller-provided object store. A failed upload affects only that page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from crawlframe.operators.outcomes import STORE_FAILED_REASON
from crawlframe.sources.objects import ObjectStore, save_objects


def save_pages(visits: DataFrame, store: ObjectStore | None) -> DataFrame:
    """Upload the body of each fetched visit to `store`, if given, and add the duration as `save_ms`.

    A failed upload sets the outcome to `store_failed` and nulls the body, so the visit gets a dead letter and no
    claim check. If URLs share a key, the last in queue order is stored: by `item_id` or else `depth`, then by URL.
    """
    if store is None:
        return visits
    order_cols = [
        name for name in ("item_id", "depth", "url") if name in visits.columns
    ]
    failure_values = {
        "outcome": "store_failed",
        "reason": STORE_FAILED_REASON,
        "body": None,
    }
    has_failed = col("save_error").isNotNull()
    return save_objects(visits, store, *order_cols).withColumns(
        {
            name: when(has_failed, value).otherwise(col(name))
            for name, value in failure_values.items()
        }
    )

"""Publish an archive as one file per page under its unescaped key, where parsers outside Spark expect it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from crawlframe.operators.pages import get_latest_writes
from crawlframe.sources.bucket import (
    IS_UNSAFE_KEY,
    read_bucket,
    quarantine_objects,
    write_bucket,
)
from crawlframe.sources.scratch import materialize, scratch_scope
from crawlframe.sources.store import Store
from crawlframe.sources.tables import repartition_small_scan

# The parent folders of a safe key. Safe keys are at most 1024 bytes long.
_PARENT_FOLDERS_SQL = "transform(slice(split(store_key, '/'), 2, 1024), (name, n) -> substring_index(store_key, '/', n + 1))"


def publish_objects(
    writes: DataFrame, bucket: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Write the latest body for each key under `bucket`, then read back and return `(store_key, status, body)`.

    The status is `unsafe_key` if the key is not a valid path, `is_folder` if it is a parent folder of another key, and
    `write_failed` if the write is rejected. These objects go to the `quarantine` table; all others are `published`.

    Republishing after the archive grows produces the same files as publishing from scratch. Files are overwritten in
    place; if a key has become a folder, its file is moved to the `withdrawn` folder. That folder and the bucket's
    manifest are stored in `quarantine_folder` (default `<bucket>.quarantine`), which must be on the bucket's file system.
    """
    spark = writes.sparkSession
    folder = quarantine_folder or f"{bucket.rstrip('/')}.quarantine"
    store = Store(
        spark, folder, {"quarantine": "store_key string, status string, body binary"}
    )
    manifest = f"{folder}/manifest"
    folders_df = writes.where(f"NOT {IS_UNSAFE_KEY}").selectExpr(
        f"explode({_PARENT_FOLDERS_SQL}) AS store_key", "true AS is_folder"
    )
    status_sql = f"CASE WHEN {IS_UNSAFE_KEY} THEN 'unsafe_key' WHEN is_folder THEN 'is_folder' ELSE 'published' END"
    with scratch_scope(spark):
        objects_df = get_latest_writes(writes, "store_key", body=col("body")).join(
            folders_df.distinct(), "store_key", "left"
        )
        objects_df = materialize(objects_df.withColumn("status", expr(status_sql)))
        quarantine_objects(
            objects_df.where("status = 'is_folder'"),
            bucket,
            f"{folder}/withdrawn",
            manifest,
        )
        results_df = write_bucket(
            repartition_small_scan(objects_df.where("status = 'published'")),
            bucket,
            escaped=False,
            manifest=manifest,
        )
        failed_df = objects_df.join(
            results_df.where("save_error IS NOT NULL"), "store_key", "left_semi"
        )
        quarantined_df = objects_df.where("status != 'published'").union(
            failed_df.withColumn("status", lit("write_failed"))
        )
        store.commit(replace={"quarantine": quarantined_df})
    published_df = read_bucket(
        spark, bucket, escaped=False, manifest=manifest
    ).withColumn("status", lit("published"))
    return store.read("quarantine").unionByName(published_df)

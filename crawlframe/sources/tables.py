"""Schemas and readers for the crawl tables, each stored as `<name>.parquet` in one folder.

URLs are raw and may be invalid. Tables ingested from a log may contain duplicate rows, including duplicate IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    # Comma-separated lists of seed URLs.
    "start_urls": "list_id bigint, urls string",
    # Every URL submitted to the frontier, before deduplication, with the page that linked to it.
    "candidates": "candidate_id bigint, url string, depth int, parent_url string, found_at timestamp",
    # One row per URL ever enqueued.
    "visited": "url string, depth int",
    # The fetch queue, consumed in ascending `item_id` order.
    "frontier": "item_id bigint, url string, depth int, enqueued_at timestamp",
    # Each download of a host's robots.txt; the status is null after a network error.
    "robots_files": "fetch_id bigint, host string, fetched_at timestamp, status_code int, body string",
    # Captured HTTP attempts, numbered from 0 per URL. Used in place of live requests during replay.
    "responses": (
        "response_id bigint, url string, attempt int, started_at timestamp, duration_ms bigint, "
        "status_code int, content_type string, redirects array<struct<status_code int, location string>>, "
        "body binary, error string"
    ),
    # Every write to the page archive. The latest has the greatest `saved_at`, with ties broken by greatest `put_id`.
    "page_store": "put_id bigint, store_key string, url string, saved_at timestamp, body binary",
    # Manual soft 404 labels (error pages served with status 200) for a subset of writes.
    "page_labels": "put_id bigint, soft_404 boolean",
    # The parser's queue of pointers to stored pages.
    "claim_checks": "claim_id bigint, url string, store_key string, depth int, enqueued_at timestamp",
    # The queues `frontier`, `parser_queue` and `dlq` (dead-letter queue), exported as JSON lines.
    "queue_dump": "line_id bigint, queue_name string, payload string",
    # One event per `robots`, `fetch`, `upload`, `download` or `parse` operation; `ts` is its start time.
    "crawl_log": (
        "event_id bigint, ts timestamp, arrived_at timestamp, node string, host string, url string, "
        "op string, ok boolean, status_code int, error_type string, duration_ms bigint, n_links int"
    ),
    # Queue pushes (`delta` 1) and pops (-1); `entry_id` links a pop to its push.
    "queue_events": "event_id bigint, ts timestamp, queue_name string, entry_id bigint, delta int",
    # Pages from external sources.
    "pages": "page_id bigint, url string, html string",
}


def conform_to_schema(df: DataFrame, schema: str, *extra_columns: str) -> DataFrame:
    """Select and cast the columns of `schema` in schema order, followed by any `extra_columns`."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields),
        *extra_columns,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, applying `repartition_small_scan` to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than the default parallelism.

    HTML, JSON and URLs compress so well that a few megabytes of Parquet can take seconds to parse. Larger
    tables already have enough input splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, oldest file first. By default, each micro-batch reads all available files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source accepts a single file only when its path is a glob.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")

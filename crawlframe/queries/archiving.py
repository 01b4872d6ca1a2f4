"""Jobs for the page archive, page history, and queue import and export."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros

from crawlframe.functions.times import MICROS_PER_DAY
from crawlframe.operators import pages
from crawlframe.plans.publish import publish_objects
from crawlframe.plans.sitemaps import SitemapExport
from crawlframe.queries.inputs import policies
from crawlframe.reports import costs, history
from crawlframe.sources import records
from crawlframe.sources.archive import PageArchive, responses_to_writes
from crawlframe.sources.scratch import new_scratch_path, write_table
from crawlframe.sources.store import Store
from crawlframe.sources.tables import read_for_parsing, read_table, read_tables
from crawlframe.sources.write_log import WriteLog


def write_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert newly downloaded bodies into the archive and report which keys were inserted, replaced or kept."""
    archive = PageArchive(spark, folder)
    archive.upsert(
        read_table(spark, data_dir, "page_store"), generation=0, label="import"
    )
    archive.upsert(
        responses_to_writes(read_table(spark, data_dir, "responses")), generation=1
    )
    change_expr = "CASE WHEN first_generation > 0 THEN 'inserted' WHEN generation > 0 THEN 'replaced' ELSE 'kept' END"
    return archive.listing().selectExpr(
        "store_key",
        "url",
        "saved_at",
        "n_bytes",
        "body_sha256",
        f"{change_expr} AS change",
    )


def publish_page_objects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish each archived page as a file named by its store key, quarantining keys that cannot be file paths."""
    folder = folder or new_scratch_path(spark)
    objects = publish_objects(
        read_table(spark, data_dir, "page_store"),
        f"{folder}/bucket",
        f"{folder}/quarantine",
    )
    return objects.selectExpr(
        "store_key",
        "status",
        "bigint(length(body)) AS n_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def export_sitemaps(
    spark: SparkSession, data_dir: str, folder: str | None = None, per_file: int = 50
) -> DataFrame:
    """Publish XML sitemaps of each site's archived pages that robots.txt allows, and read them back."""
    sitemaps = SitemapExport(spark, folder)
    sitemaps.export(
        read_table(spark, data_dir, "page_store"), policies(spark, data_dir), per_file
    )
    return sitemaps.entries()


def prune_archive(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: datetime | None = None,
) -> DataFrame:
    """Delete writes superseded as of `cut_off`, which defaults to one week before the last write."""
    archive = WriteLog(spark, folder)
    archive.add(read_table(spark, data_dir, "page_store"), label="import")
    archive.prune(cut_off or _week_before_last_write(archive.read("writes")))
    return archive.inventory()


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join claim checks to archived page bodies, flagging missing or overwritten objects."""
    return pages.load_pages(*read_tables(spark, data_dir, "claim_checks", "page_store"))


def archive_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive keys that are directory prefixes of other keys and would conflict on a file system."""
    return costs.find_key_conflicts(read_table(spark, data_dir, "page_store"))


def archive_snapshot(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    instant: datetime | None = None,
) -> DataFrame:
    """Write a snapshot of the archive as of `instant`, which defaults to one week before the last write."""
    writes = read_table(spark, data_dir, "page_store")
    return write_table(
        history.get_snapshot_as_of(writes, instant or _week_before_last_write(writes)),
        folder,
    ).drop("body")


def page_change_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact repeated captures into a version history table with deduplicated page bodies."""
    writes = read_table(spark, data_dir, "page_store")
    tables = {
        "versions": history.build_page_versions(writes),
        "bodies": history.get_distinct_bodies(writes),
    }
    store = Store(
        spark,
        folder,
        {name: table.schema.toNullable().toDDL() for name, table in tables.items()},
    )
    store.commit(replace=tables)
    return store.read("versions")


def archive_link_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived link to the nearest capture of its target so the archive can be browsed."""
    return history.match_links_to_captures(
        read_for_parsing(spark, data_dir, "page_store")
    )


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List links added or removed between consecutive captures of each page."""
    return history.link_changes(read_for_parsing(spark, data_dir, "page_store"))


def recrawl_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's change rate and the probability that its stored copy is stale."""
    return history.recrawl_priority(read_table(spark, data_dir, "page_store"))


def read_crawl_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import a JSON Lines dump of the three queues as typed tables, quarantining invalid records."""
    return records.ImportedRecords(spark, folder).load(
        read_for_parsing(spark, data_dir, "queue_dump")
    )


def write_crawl_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export frontier items, claim checks and dead letters as JSON Lines, and read the files back."""
    frontier, claims, queue_dump = read_tables(
        spark, data_dir, "frontier", "claim_checks", "queue_dump"
    )
    exported_records = records.ExportedRecords(spark, folder)
    exported_records.export(
        frontier, claims.distinct(), records.parse_dead_letters(queue_dump)
    )
    return records.parse_records(exported_records.lines()).selectExpr(
        "queue_name", "url", "depth", "coalesce(store_key, reason) AS detail", "payload"
    )


def _week_before_last_write(writes: DataFrame) -> Column:
    return timestamp_micros(
        unix_micros(history.last_write_time(writes)) - 7 * MICROS_PER_DAY
    )

"""Export XML sitemaps (Sitemaps 0.9) of the archived pages allowed by robots.txt, with their last-modified times.

Each site gets a folder containing `sitemap-1.xml` and so on, plus `index-1.xml`, which lists them. Entries are
numbered in parallel regardless of site size, and no row ever collects more than one file's entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from crawlframe.functions import urls
from crawlframe.functions.sql import evaluate_once, quote
from crawlframe.functions.times import format_rfc3339
from crawlframe.operators.robots import apply_robots
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate
from crawlframe.reports.history import build_page_versions
from crawlframe.sources.bucket import read_bucket, write_bucket
from crawlframe.sources.scratch import materialize, scratch_scope
from crawlframe.sources.store import Store

# Limits and character escapes required by the Sitemaps protocol.
MAX_ENTRIES = 50_000
_MAX_FILE_BYTES = 50_000_000
_MAX_LOC_CHARS = 2047
_ESCAPES = {"&": "&amp;", "'": "&apos;", '"': "&quot;", ">": "&gt;", "<": "&lt;"}
_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"

# Headroom for the XML header and footer, and for one entry that overruns the byte budget.
_RESERVED_BYTES = 20_000
_FILE_SCHEMA = "store_key string, body binary"


class SitemapExport(Store):
    """A store for the sitemap files under `location()` and the `too_long` table of URLs over the length limit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(
            spark,
            folder,
            {"sitemaps": _FILE_SCHEMA, "too_long": "url string, n_chars int"},
        )

    def export(
        self, writes: DataFrame, policies: DataFrame, per_file: int = MAX_ENTRIES
    ) -> None:
        """Atomically replace the current export with sitemaps built from an archive's writes.

        Each site's URLs are written in bytewise order, `per_file` per file, or fewer if the file could exceed 50 MB.
        """
        if not 0 < per_file <= MAX_ENTRIES:
            raise ValueError(f"a sitemap holds 1 to {MAX_ENTRIES} entries")
        with scratch_scope(self.spark):
            pages = materialize(_select_sitemap_pages(writes, policies))
            entries_df = _assign_entries_to_files(
                pages.where(col("n_chars") <= _MAX_LOC_CHARS), per_file
            )
            files_df = _files(entries_df, "sitemap", "urlset").union(
                _files(_build_index_entries(entries_df), "index", "sitemapindex")
            )
            self.commit(
                replace={
                    "sitemaps": files_df,
                    "too_long": pages.where(col("n_chars") > _MAX_LOC_CHARS),
                }
            )
        self.free()

    def location(self) -> str:
        """Return the root folder of the current export, which has one subfolder per site."""
        return f"{self.paths('sitemaps')[0]}/sites"

    def entries(self) -> DataFrame:
        """Parse the exported files into `(loc, site, lastmod, file_no)` rows."""
        files_df = read_bucket(
            self.spark,
            self.location(),
            escaped=False,
            manifest=f"{self.location()}.manifest",
        )
        raw_entries_df = files_df.selectExpr(
            r"try_cast(regexp_extract(store_key, '-([0-9]+)[.]xml$') AS int) AS file_no",
            "explode(regexp_extract_all(string(body), '<url><loc>([^<]*+</loc><lastmod>[^<]*+)')) AS entry",
        )
        loc_sql = "substring_index(entry, '<', 1)"
        for character, escape in reversed(_ESCAPES.items()):
            loc_sql = f"replace({loc_sql}, {quote(escape)}, {quote(character)})"
        parsed_df = raw_entries_df.selectExpr(
            f"{loc_sql} AS loc",
            "timestamp(substring_index(entry, '>', -1)) AS lastmod",
            "file_no",
        )
        return _with_site(parsed_df).select("loc", "site", "lastmod", "file_no")

    def _write(
        self, rows: DataFrame, table: str, path: str, is_replacement: bool
    ) -> list[str]:
        if table != "sitemaps":
            return super()._write(rows, table, path, is_replacement)
        results_df = write_bucket(
            rows, f"{path}/sites", escaped=False, manifest=f"{path}/sites.manifest"
        )
        if failure := results_df.where("save_error IS NOT NULL").first():
            raise OSError(f"cannot write {failure.store_key}: {failure.save_error}")
        return [path]


def _select_sitemap_pages(writes: DataFrame, policies: DataFrame) -> DataFrame:
    """Return `(url, loc, n_chars, lastmod)` for allowed HTTP pages. Unchanged captures do not update `lastmod`."""
    current_df = build_page_versions(writes.where(urls.has_http_scheme("url"))).where(
        "valid_to IS NULL"
    )
    allowed_df = apply_robots(
        current_df.selectExpr("url", "valid_from AS lastmod"), policies
    ).where("allowed AND host != ''")
    encoded_df = evaluate_once(allowed_df, loc=urls.percent_encode_unprintable("url"))
    return encoded_df.selectExpr("url", "loc", "length(loc) AS n_chars", "lastmod")


def _with_site(entries_df: DataFrame) -> DataFrame:
    return evaluate_once(
        entries_df, site=concat(urls.scheme("loc"), lit("://"), urls.host("loc"))
    )


def _assign_entries_to_files(pages: DataFrame, per_file: int) -> DataFrame:
    """Return `(site, file_no, place, xml)`. Each entry uses an equal share of a file's bytes, or its length if larger."""
    bytes_per_entry = (_MAX_FILE_BYTES - _RESERVED_BYTES) // per_file
    xml_sql = f"concat('<url><loc>', {_escape_xml('loc')}, '</loc><lastmod>', {format_rfc3339('lastmod')}, '</lastmod></url>\\n')"
    deduped_df = _with_site(pages.groupBy("loc").agg(F.max("lastmod").alias("lastmod")))
    window = ChunkedWindow.of(
        deduped_df.selectExpr("site", "loc", f"{xml_sql} AS xml"), ["site"], ["loc"]
    )
    offsets_df = window.with_running(
        place=RunningAggregate(
            "sum", f"greatest(length(xml), {bytes_per_entry})", include_current=False
        )
    ).rows
    return offsets_df.selectExpr(
        "site", f"place DIV {bytes_per_entry * per_file} + 1 AS file_no", "place", "xml"
    )


def _build_index_entries(entries_df: DataFrame) -> DataFrame:
    """Build one index entry per sitemap. Index files have the same limits, so a very large site gets several."""
    xml_sql = f"concat('<sitemap><loc>', {_escape_xml('site')}, '/sitemap-', file_no, '.xml</loc></sitemap>\\n')"
    per_index_sql = f"least({MAX_ENTRIES}, {_MAX_FILE_BYTES - _RESERVED_BYTES} DIV (length({_escape_xml('site')}) + 100))"
    sitemaps_df = entries_df.select("site", "file_no").distinct()
    return sitemaps_df.selectExpr(
        "site", f"(file_no - 1) DIV {per_index_sql} + 1", "file_no", xml_sql
    ).toDF(*entries_df.columns)


def _files(entries_df: DataFrame, file_prefix: str, root_tag: str) -> DataFrame:
    """Build each file's path and content. A site's folder is its sanitized name plus a hash suffix for uniqueness."""
    folder_sql = "concat(left(regexp_replace(lower(site), '[^a-z0-9.]+', '-'), 100), '-', left(sha2(site, 256), 24))"
    header_sql = quote(
        f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag} xmlns="{_NAMESPACE}">\n'
    )
    grouped_df = entries_df.groupBy("site", "file_no").agg(
        expr("sort_array(collect_list(struct(place, xml))) AS listed")
    )
    return grouped_df.selectExpr(
        f"concat({folder_sql}, '/{file_prefix}-', file_no, '.xml') AS store_key",
        f"binary(concat({header_sql}, array_join(listed.xml, ''), '</{root_tag}>\\n')) AS body",
    )


def _escape_xml(text: str) -> str:
    for character, escape in _ESCAPES.items():
        text = f"replace({text}, {quote(character)}, {quote(escape)})"
    return text

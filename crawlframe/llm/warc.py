"""Convert legacy ARC files to deduplicated WARC files, and read WARC files.

Each file is streamed record by record in a single task. The first pass computes payload digests, Spark selects one
canonical record per payload, and the second pass converts each file. Payloads are never shuffled.
"""

import io
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct, substr
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.llm.archive_records import (
    ArcRecord,
    digest,
    read_arc_records,
    read_warc_records,
    split_http,
    build_warc_record,
)
from crawlframe.llm.frames import join_on_expressions
from crawlframe.operators.skew import skew_join, get_target_parallelism
from crawlframe.sources.files import FileSystem, arrow_uri
from crawlframe.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20

_COMMON_FIELDS = {
    **dict.fromkeys(
        ("file", "record_id", "url", "date", "http_head", "payload_digest"), pa.string()
    ),
    "payload_bytes": pa.int64(),
}
_RESPONSE_SCHEMA = pa.schema(_COMMON_FIELDS | {"offset": pa.int64()})
_RECORD_SCHEMA = pa.schema(
    _COMMON_FIELDS
    | dict.fromkeys(("record_type", "refers_to", "held_digest"), pa.string())
    | {"intact": pa.bool_(), "payload": pa.binary()}
)
_COUNT_COLUMNS = ("n_records", "n_revisits", "n_truncated", "n_skipped_bytes")


def convert_arc_files(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    precedence: str = "date",
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` file `NAME` under `arc_folder` to `NAME.warc.gz` in `warc_folder`.

    Returns one row per `file` with `n_records`, `n_revisits`, `n_truncated` and `n_skipped_bytes`. Each record is a
    separate gzip member. Record IDs are derived from the file name, offset and header, so task retries and reruns
    produce identical bytes. An output file becomes visible only once it is complete.

    HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the smallest
    `precedence` remains a response and the rest become revisit records that refer to it. `precedence` is a SQL
    expression over `file`, `offset`, `url`, `date` and `http_head`; nulls sort last and ties are broken by record ID.
    Empty payloads are handled like any other, large payloads are not truncated, and duplicate records get distinct
    IDs. A folder without ARC files returns no rows.

    Invalid header lines are skipped and counted. A record cut off by EOF is marked as truncated. A missing version
    block or corrupt compression raises an error that includes the file name.
    """
    source_uri = arrow_uri(spark, arc_folder)
    files = _files(spark, arc_folder, "*.{arc,arc.gz}")
    responses = materialize(
        _scan_files(files, source_uri, _responses, _RESPONSE_SCHEMA)
        .where(col("payload_bytes") >= min_revisit_bytes)
        .withColumn("precedence", expr(precedence))
        .drop("http_head")
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    original_sql = "min(struct(precedence IS NULL AS is_last, precedence, record_id, url, date)) AS original"
    originals = (
        responses.groupBy(*dedup_keys)
        .agg(expr(original_sql), count("*").alias("count"))
        .where("count > 1")
    )
    revisits = (
        skew_join(responses, originals, dedup_keys)
        .where("record_id != original.record_id")
        .select("file", "offset", "original.record_id", "original.url", "original.date")
    )
    FileSystem(spark, warc_folder).make_folder(warc_folder)
    target_uri = arrow_uri(spark, warc_folder)
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    file_groups = (
        files.unionByName(revisits, allowMissingColumns=True)
        .repartition(get_target_parallelism(spark), "file")
        .groupBy("file")
    )
    return materialize(
        file_groups.applyInArrow(
            lambda group: _convert_file(source_uri, target_uri, gzip_level, group),
            f"file string, {counts_ddl}",
        )
    )


def read_warc_files(
    spark: SparkSession, folder: str, payloads: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder`, returning one row per record.

    `record_id`, `record_type`, `url`, `date`, `payload_digest` and `refers_to` come from the WARC headers and are null
    if absent. `http_head`, `payload`, `payload_bytes` and `held_digest` describe the stored content, so a revisit has
    an empty payload. `intact` indicates whether the block matches its declared length and SHA-1. With
    `payloads=False`, `payload` is null.
    """
    files = _files(spark, folder, "*.{warc,warc.gz}")
    return _scan_files(
        files,
        arrow_uri(spark, folder),
        partial(_iter_warc_rows, payloads),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the response each revisit refers to, or null if there is none."""
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("target"), struct(*columns).alias("original")
    )
    # Give records without `refers_to` a unique, non-matching join key to avoid null-key skew.
    return join_on_expressions(
        records, originals, target="coalesce(refers_to, concat('not ', record_id))"
    )


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List matching `file` paths relative to `folder`, partitioned by file size, without reading their contents."""
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    prefix = FileSystem(spark, folder).qualified(folder)
    return listing.select(substr("path", lit(len(prefix) + 2)).alias("file"))


def _scan_files(
    files: DataFrame,
    folder: str,
    read_rows: Callable[..., Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Call `read_rows` with each file's name and stream, emitting the rows in size-bounded Arrow batches."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            with _open_archive_file(folder, file) as stream:
                for row in read_rows(file, stream):
                    buffer.append(row)
                    buffer_bytes += (
                        256 + len(row["http_head"]) + len(row.get("payload") or b"")
                    )
                    if buffer_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.mapInArrow(scan_partition, from_arrow_schema(schema))


@contextmanager
def _open_archive_file(folder: str, file: str) -> Iterator[io.BufferedReader]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    with filesystem.open_input_file(f"{root}/{file}") as raw_file:
        is_compressed = raw_file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        raw_file.seek(0)
        try:
            decompressed = (
                pa.CompressedInputStream(raw_file, "gzip")
                if is_compressed
                else raw_file
            )
            yield io.BufferedReader(decompressed, _BUFFER_BYTES)
        except (OSError, ValueError) as error:
            raise OSError(f"cannot process {file}: {error}") from error


def _make_record_id(file: str, record: ArcRecord) -> str:
    return f"<{uuid5(NAMESPACE_URL, b'%b#%d %b' % (file.encode(), record.offset, record.header[0])).urn}>"


def _responses(file: str, stream: io.BufferedReader) -> Iterator[dict]:
    for record in read_arc_records(stream):
        if (
            isinstance(record, ArcRecord)
            and record.warc_type == "response"
            and not record.is_truncated
        ):
            http_head, payload = split_http(record.block)
            yield {
                "file": file,
                "offset": record.offset,
                "record_id": _make_record_id(file, record),
                "url": record.url,
                "date": record.date,
                "http_head": http_head.decode("latin-1"),
                "payload_digest": digest(payload),
                "payload_bytes": len(payload),
            }


def _iter_warc_rows(
    payloads: bool, file: str, stream: io.BufferedReader
) -> Iterator[dict]:
    for headers, block in read_warc_records(stream):
        http_head, payload = split_http(block)
        declared_digest = headers.get("warc-block-digest", "")
        digest_mismatch = declared_digest.startswith(
            "sha1:"
        ) and declared_digest != digest(block)
        yield {
            "file": file,
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest"),
            "held_digest": digest(payload),
            "intact": len(block) == int(headers["content-length"])
            and not digest_mismatch,
            "http_head": http_head.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload": payload if payloads else None,
        }


def _convert_file(
    source_uri: str, target_uri: str, gzip_level: int, file_group: pa.Table
) -> pa.Table:
    file = file_group["file"][0].as_py()
    counts = Counter()
    originals_by_offset = {
        row["offset"]: row for row in file_group.drop_columns("file").to_pylist()
    }
    filesystem, root = fs.FileSystem.from_uri(target_uri)
    folder = f"{root}/{file}".rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.part"
    with _open_archive_file(source_uri, file) as stream, filesystem.open_output_stream(
        temp_path, None, _BUFFER_BYTES
    ) as output:
        for record in read_arc_records(stream):
            if isinstance(record, bytes):
                counts["n_skipped_bytes"] += len(record)
                continue
            warc_bytes = _to_warc_record(
                file, record, originals_by_offset.get(record.offset)
            )
            output.write(zlib.compress(warc_bytes, gzip_level, _GZIP_FORMAT))
            counts["n_records"] += 1
            counts["n_revisits"] += record.offset in originals_by_offset
            counts["n_truncated"] += record.is_truncated
    filesystem.move(temp_path, f"{root}/{file}.warc.gz")
    return pa.Table.from_pylist(
        [{"file": file} | {name: counts[name] for name in _COUNT_COLUMNS}]
    )


def _to_warc_record(file: str, record: ArcRecord, original: dict | None) -> bytes:
    """Convert an ARC record to a WARC record, producing a revisit record if `original` is given."""
    headers = {
        "WARC-Type": record.warc_type,
        "WARC-Record-ID": _make_record_id(file, record),
        "WARC-Date": record.date,
    }
    if record.warc_type == "warcinfo":
        warcinfo_headers = {
            "WARC-Filename": f"{file.rpartition('/')[2]}.warc.gz",
            "Content-Type": "text/plain",
        }
        return build_warc_record(
            headers | warcinfo_headers, record.header[0] + record.block
        )
    http_head, payload = split_http(record.block)
    ip_address = record.header["ip"].decode()
    media_type = record.header["media_type"].decode("latin-1")
    if "/" not in media_type or not media_type.isprintable():
        media_type = "application/octet-stream"
    headers |= {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if ip_address in ("-", "0.0.0.0") else ip_address,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            "application/http;msgtype=response" if http_head else media_type
        ),
    }
    if original is None:
        return build_warc_record(headers, record.block)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(headers | revisit_headers, http_head)

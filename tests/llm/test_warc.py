"""Tests for ARC-to-WARC conversion on synthetic files, including deliberately corrupted ones."""

import gzip
import io
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from crawlframe.llm.archive_records import read_arc_records
from crawlframe.llm.warc import convert_arc_files, read_warc_files, resolve_revisits
from tests.helpers import assert_same_rows, collect_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
HEADER_LIKE_PAYLOAD = (
    b"\xff\r\n\r\nWARC/1.1\r\n\nhttp://x.test/ 192.0.2.9 19990101000000 text/html 3\n"
)


def record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19970101120000",
    media_type: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {media_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def version_block(version: int) -> bytes:
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL and so on\n".encode(),
        media_type="text/plain",
    )


def convert(spark, folder: Path, files: dict[str, bytes], **options) -> list[tuple]:
    (folder / "arc").mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / "arc" / name).parent.mkdir(exist_ok=True)
        (folder / "arc" / name).write_bytes(content)
    return sorted(
        collect_rows(
            convert_arc_files(
                spark, str(folder / "arc"), str(folder / "warc"), **options
            )
        )
    )


def test_parses_arc_v1_and_v2_headers():
    content = b"".join(
        version_block(version)
        + record(
            version,
            "http://a.test/a b ü 1",
            HEADER_LIKE_PAYLOAD,
            "199701011200",
            "text/html; charset=x",
        )
        + record(version, "dns:a.test", b"", "19971341000000", "")
        for version in (1, 2)
    )
    parsed = [
        (rec.warc_type, rec.url, rec.date, rec.block)
        for rec in read_arc_records(io.BytesIO(content))
    ]
    assert [row[0] for row in parsed[::3]] == ["warcinfo"] * 2
    assert (
        parsed[1::3]
        == [
            (
                "resource",
                "http://a.test/a%20b%20%C3%BC%201",
                "1997-01-01T12:00:00Z",
                HEADER_LIKE_PAYLOAD,
            )
        ]
        * 2
    )
    assert parsed[2::3] == [("resource", "dns:a.test", "1970-01-01T00:00:00Z", b"")] * 2


@pytest.mark.parametrize("version", [1, 2])
def test_parses_records_with_malformed_or_very_long_headers(version):
    long_url = "http://a.test/" + "x" * (3 << 20)
    content = version_block(version) + record(version, long_url, b"1")
    content += record(version, "http://a.test/no-ip", b"2").replace(b"192.0.2.1", b"")
    content += record(
        version, "http://a.test/type", b"3", media_type="text/html charset=x 7"
    )
    parsed = [(rec.url, rec.block) for rec in read_arc_records(io.BytesIO(content))][1:]
    assert parsed == [
        (long_url, b"1"),
        ("http://a.test/no-ip", b"2"),
        ("http://a.test/type", b"3"),
    ]


def test_preserves_payloads_and_writes_duplicates_as_revisits(spark, tmp_path):
    large_payload = bytes(range(256)) * 20_000
    v1_records = [
        version_block(1),
        record(
            1,
            "http://a.test/late",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
            "20010101000000",
        ),
    ]
    v1_records += [record(1, "http://a.test/empty", HTTP_HEADERS)] * 2
    v2_records = [
        version_block(2),
        record(2, "http://a.test/early", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
    ]
    v2_records += [record(2, "http://b.test/", HTTP_HEADERS + large_payload)]
    files = {
        "a.arc": b"".join(v1_records),
        "sub folder/b%20.arc.gz": b"".join(map(gzip.compress, v2_records)),
        "c.txt": b"?",
    }
    assert convert(spark, tmp_path, files) == [
        ("a.arc", 4, 2, 0, 0),
        ("sub folder/b%20.arc.gz", 3, 0, 0, 0),
    ]

    records_df = read_warc_files(spark, str(tmp_path / "warc"))
    assert collect_rows(
        records_df.selectExpr("count(DISTINCT record_id)", "bool_and(intact)")
    ) == [(7, True)]
    assert (
        records_df.where(
            "record_type = 'response' AND held_digest = payload_digest"
        ).count()
        == 3
    )
    captures_df = resolve_revisits(records_df, "url", "payload_digest").where(
        "record_type != 'warcinfo'"
    )
    assert_same_rows(
        captures_df.selectExpr(
            "url",
            "record_type",
            "payload",
            "original.url",
            f"payload_digest = '{EMPTY_DIGEST}'",
        ),
        [
            ("http://a.test/early", "response", HEADER_LIKE_PAYLOAD, None, False),
            ("http://a.test/late", "revisit", b"", "http://a.test/early", False),
            ("http://a.test/empty", "response", b"", None, True),
            ("http://a.test/empty", "revisit", b"", "http://a.test/empty", True),
            ("http://b.test/", "response", large_payload, None, False),
        ],
    )

    warc_bytes = (tmp_path / "warc" / "a.arc.warc.gz").read_bytes()
    first_member = zlib.decompressobj(31).decompress(warc_bytes)
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )
    assert convert(spark, tmp_path, {}, min_revisit_bytes=1)[0][2] == 1
    convert(spark, tmp_path, {})
    assert (tmp_path / "warc" / "a.arc.warc.gz").read_bytes() == warc_bytes


def test_reports_corrupt_input(spark, tmp_path):
    valid_record = record(1, "http://a.test/", HTTP_HEADERS + b"page")
    corrupt_content = (
        version_block(1)
        + b"stray bytes\n"
        + valid_record
        + valid_record.replace(b" 37\n", b" 999999999999\n")
    )
    assert convert(spark, tmp_path, {}) == []
    assert convert(spark, tmp_path, {"a.arc": corrupt_content}) == [
        ("a.arc", 3, 0, 1, len(b"stray bytes\n"))
    ]
    assert b"WARC-Truncated: unspecified" in gzip.decompress(
        (tmp_path / "warc" / "a.arc.warc.gz").read_bytes()
    )
    with pytest.raises(PythonException, match="cannot process b.arc"):
        convert(spark, tmp_path, {"b.arc": valid_record})

"""Web archive record formats: legacy ARC versions 1 and 2, and WARC 1.1 (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

# Match the whole header line, because legacy crawlers wrote empty fields and left spaces in URLs and media types.
_ARC_FIELDS = rb"(?>(?P<url>\S.*?) (?P<ip>[0-9a-fA-F.:-]*+) (?P<date>[0-9]{8,17}) )(?P<media_type>.*?)"
_ARC_2_FIELDS = rb" (?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>[0-9]+) (?P<file_name>\S+)"
_ARC_LENGTH = rb" (?P<length>[0-9]{1,18})\r?\n"
_ARC_HEADERS = {
    1: re.compile(_ARC_FIELDS + _ARC_LENGTH),
    2: re.compile(_ARC_FIELDS + _ARC_2_FIELDS + _ARC_LENGTH),
}
_VERSION_BLOCK_URL = b"filedesc:"

_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_READ_CHUNK_BYTES = 1 << 24
_UNPRINTABLE = re.compile(rb"[^!-~]+")


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record with its parsed header line. `offset` is measured in uncompressed bytes."""

    offset: int
    header: re.Match[bytes]
    block: bytes

    @property
    def url(self) -> str:
        """The record URL, with spaces, control characters and non-ASCII bytes percent-encoded."""
        return _UNPRINTABLE.sub(
            lambda match: quote(match[0]).encode(), self.header["url"]
        ).decode()

    @property
    def date(self) -> str:
        """The record timestamp in WARC format. Invalid dates fall back to the Unix epoch."""
        digits = self.header["date"].decode().ljust(14, "0")
        try:
            timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}Z")
        except ValueError:
            timestamp = datetime.fromtimestamp(0, UTC)
        return timestamp.isoformat().replace("+00:00", "Z")

    @property
    def warc_type(self) -> str:
        """`warcinfo` for a version block, `response` for an HTTP response and `resource` for anything else."""
        if self.header["url"].startswith(_VERSION_BLOCK_URL):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.header["length"])


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord | bytes]:
    """Yield the records of an ARC file. Unparseable lines between records are yielded as raw bytes.

    Each version block sets the format of subsequent header lines, so concatenated files are supported.
    """
    header_pattern, offset = None, 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        is_version_block = line.startswith(_VERSION_BLOCK_URL)
        if is_version_block:
            header = _ARC_HEADERS[2].fullmatch(line) or _ARC_HEADERS[1].fullmatch(line)
        elif header_pattern:
            header = header_pattern.fullmatch(line)
        else:
            raise ValueError("an ARC file must begin with a version block")
        if not header:
            yield line
            continue
        block = _read_up_to(stream, int(header["length"]))
        offset += len(block)
        if is_version_block:
            if not block.startswith((b"1 ", b"2 ")):
                raise ValueError(f"unknown ARC version in {block[:20]!r}")
            header_pattern = _ARC_HEADERS[int(block[:1])]
        yield ArcRecord(start, header, block)


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` for each record of a WARC file, with header field names lowercased."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while (field := stream.readline().decode(errors="replace")).strip():
            if field[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {field.strip()}"
            else:
                name = field.partition(":")[0].lower()
                fields[name] = field[len(name) + 1 :].strip()
        yield fields, _read_up_to(stream, int(fields["content-length"]))


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header (including the blank line) and payload. Non-HTTP blocks are all payload."""
    header_end = _HTTP_HEAD_END.search(block).end() if block.startswith(b"HTTP/") else 0
    return block[:header_end], block[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid allocating an untrusted declared length up front."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)

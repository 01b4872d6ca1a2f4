"""Parse queue records with the standard library's JSON parser."""

import json
import re
from datetime import datetime

MALFORMED_ROW = (True, None, None, None, None, None)


def record(queue_name: str, payload: str) -> tuple:
    """Parse a queue payload into `(is_bad, url, depth, store_key, reason, recorded_at)`."""
    try:
        parsed = json.loads(payload, parse_constant=int)
    except ValueError:
        return MALFORMED_ROW
    if queue_name not in ("frontier", "parser_queue", "dlq") or not isinstance(
        parsed, dict
    ):
        return MALFORMED_ROW
    target = parsed.get("target") if queue_name == "dlq" else parsed
    if not isinstance(target, dict):
        return MALFORMED_ROW
    url, depth = map(
        target.get,
        ("url", "depth") if queue_name == "parser_queue" else ("URL", "Depth"),
    )
    depth = 0 if depth is None else depth
    if (
        not isinstance(url, str)
        or type(depth) is not int
        or not -(2**31) <= depth < 2**31
    ):
        return MALFORMED_ROW
    string_fields = {
        name: value for name, value in parsed.items() if isinstance(value, str)
    }
    if queue_name == "parser_queue":
        return (
            False,
            url,
            depth,
            string_fields.get("s3_key"),
            None,
            _parse_timestamp(string_fields.get("saved_at", "")),
        )
    if queue_name == "dlq":
        return (
            False,
            url,
            depth,
            None,
            string_fields.get("error"),
            _parse_timestamp(string_fields.get("time", "")),
        )
    return False, url, depth, None, None, None


def cause(reason: str | None) -> str:
    if status_match := re.fullmatch("non-200 status code: ([0-9]{3})", reason or ""):
        return f"http_{status_match[1]}"
    cause_by_reason = {
        "Nil Body Response": "nil_body",
        "Storage Upload Failed": "store_failed",
        "": "unknown",
    }
    return cause_by_reason.get(reason or "", "transport")


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", text.upper()
    ):
        return None
    try:
        return datetime.fromisoformat(text.upper())
    except ValueError:
        return None

"""URL parsing and resolution, following RFC 3986 step by step."""

import re
from string import ascii_letters, digits
from typing import NamedTuple
from urllib.parse import quote, unquote_to_bytes


class Url(NamedTuple):
    scheme: str | None
    authority: str | None
    path: str
    query: str | None


def parse(url: str) -> Url | None:
    """Return the components of a URL, or None if it is invalid."""
    rest, _, fragment = url.partition("#")
    if any(c < " " or c == "\x7f" for c in rest):
        return None
    rest, query_separator, query = rest.partition("?")
    scheme = authority = None
    if scheme_match := re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", rest):
        scheme, rest = scheme_match[1].lower(), rest[scheme_match.end() :]
    elif ":" in rest.partition("/")[0]:
        return None
    if re.search("%(?![0-9A-Fa-f]{2})", f"{rest}#{fragment}"):
        return None
    if rest.startswith("//"):
        authority = rest[2:].partition("/")[0]
        rest = rest[2 + len(authority) :]
        _, colon, port = re.sub(
            r"\[[^]]*]", "x", authority.rpartition("@")[2]
        ).rpartition(":")
        if " " in authority or (colon and set(port) - set(digits)):
            return None
    return Url(scheme, authority, rest, query if query_separator else None)


def host(url: str) -> str | None:
    parts = parse(url)
    return parts and (parts.authority or "").rpartition("@")[2]


def is_requestable(url: str) -> bool:
    return bool(host(url)) and parse(url).scheme in ("http", "https")


def resolve(base_url: str, href: str) -> str | None:
    base, link = parse(base_url), parse(href)
    if base is None or link is None:
        return None
    base_path = _encoded_path(base)
    path = _encoded_path(link)
    scheme = link.scheme or base.scheme
    authority = link.authority
    query = link.query
    if link.scheme is not None or link.authority is not None:
        path = _remove_dot_segments(path)
    else:
        authority = base.authority
        if path == "":
            path = base_path
            query = base.query if query is None else query
        elif path.startswith("/"):
            path = _remove_dot_segments(path)
        elif authority is not None and base_path == "":
            path = _remove_dot_segments("/" + path)
        else:
            path = _remove_dot_segments(base_path[: base_path.rfind("/") + 1] + path)
    return (
        ("" if scheme is None else scheme + ":")
        + ("" if authority is None else "//" + authority)
        + path
        + ("" if query is None else "?" + query)
    )


def storage_key(url: str) -> str:
    key = url.removeprefix("http://").removeprefix("https://")
    return key + (
        "index.html" if key.endswith("/") else "" if "." in key else "/index.html"
    )


def canonical(url: str) -> str:
    parts = parse(url)
    normalized_host = (
        host(url)
        .encode()
        .lower()
        .decode()
        .removesuffix(":80" if parts.scheme == "http" else ":443")
    )
    path = parts.path.removesuffix(
        "/index.html" if parts.path.endswith("/index.html") else "/"
    )
    query_params = sorted(
        p for p in (parts.query or "").split("&") if p and not p.startswith("utm_")
    )
    return (
        normalized_host + path + ("?" + "&".join(query_params) if query_params else "")
    )


def _encoded_path(url: Url) -> str:
    is_opaque = (
        url.scheme is not None
        and url.authority is None
        and not url.path.startswith("/")
    )
    if is_opaque or set(url.path) <= set(
        ascii_letters + digits + "%-_.~!$&'()*+,/:;=@[]"
    ):
        return url.path
    return quote(unquote_to_bytes(url.path), safe="$&+,/:;=@")


def _remove_dot_segments(path: str) -> str:
    output = ""
    while path:
        if path.startswith(("../", "./")):
            path = path.partition("/")[2]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            output = output.rpartition("/")[0]
        elif path in (".", ".."):
            path = ""
        else:
            end = (path + "/").find("/", 1)
            output, path = output + path[:end], path[end:]
    return output

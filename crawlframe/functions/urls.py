"""URL parsing, RFC 3986 resolution and storage keys. Arguments are column names or SQL expressions.

Spark's `parse_url` drops ports and rejects URLs that are common on the web (an underscore in the
host, a space in the path), and `url_decode` decodes `+` as a space, so URLs are parsed with regular expressions.
"""

from itertools import takewhile
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, col, expr

from crawlframe.functions.sql import ascii_lower, let, quote

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ESCAPE = r"%[0-9A-Fa-f]{2}"
_CONTROL = r"\x00-\x1f\x7f"
_USER_INFO = r"(?:[^/?#@]*+@)*+"
_AUTHORITY_END = r"(?![^/?#])"

# The grammar of a valid URL. Colons inside square brackets belong to an IPv6 address, not to the port.
_UP_TO_COLON = r"(?:[^/?#:\[]++|\[[^\]/?#]*+\]|\[)*+"
_HOST_AND_PORT = rf"{_UP_TO_COLON}(?::(?:{_UP_TO_COLON}:)*+[0-9]*+)?+{_AUTHORITY_END}"
_AUTHORITY_LOOKAHEAD = rf"(?=(?:[^/?#% {_CONTROL}]++|{_ESCAPE})*+{_AUTHORITY_END})"
_VALID_START = rf"(?>{_SCHEME}|(?![^/?#:]*+:))"
_VALID_AUTHORITY = rf"(?://{_AUTHORITY_LOOKAHEAD}{_USER_INFO}{_HOST_AND_PORT}|(?!//))"
_VALID_PATH = rf"(?:[^?#%{_CONTROL}]++|{_ESCAPE})*+"
_VALID_QUERY = rf"(?:\?[^#{_CONTROL}]*)?+"
_VALID_FRAGMENT = rf"(?:#(?:[^%]++|{_ESCAPE})*+)?+"
_VALID_URL = quote(
    rf"\A{_VALID_START}{_VALID_AUTHORITY}{_VALID_PATH}{_VALID_QUERY}{_VALID_FRAGMENT}\z"
)

_HOST = quote(rf"\A(?:{_SCHEME})?+//{_USER_INFO}([^/?#]*+)")

# Fast path: most URLs have no port, escape or fragment, so they are valid and can be split on slashes.
_SIMPLE_ORIGIN = r"https?://[\w.\-]+"
_SIMPLE_URL = quote(rf"\A{_SIMPLE_ORIGIN}(?>/[&-~]*)?\z")

# In order of appearance. Each component keeps its delimiter to distinguish a missing component from an empty one.
_COMPONENT_PATTERNS = {
    "scheme": f"(?:{_SCHEME})?",
    "authority": "(?://[^/?#]*)?",
    "path": "[^?#]*",
    "query": "[^#]*",
}

# A path containing only these characters is treated as properly encoded.
_ENCODED_PATH = quote(r"\A[A-Za-z0-9%\-_.~!$&'()*+,/:;=@\[\]]*+\z")
# Characters left unescaped when any other path is re-encoded.
_SAFE_PATH_CHARS = ascii_letters + digits + "-_.~$&+,/:;=@"
_OPAQUE_URL = quote(rf"\A{_SCHEME}(?!/)")

# Fast path: most links need neither encoding nor dot-segment removal and skip the general algorithm.
_NORMALIZED_SUFFIX = (
    rf"(?:[\w\-.~+,=()]+|/(?!\.)|{_ESCAPE})*+{_VALID_QUERY}{_VALID_FRAGMENT}\z"
)
_NORMALIZED_ABSOLUTE_URL = quote(
    rf"\A{_SIMPLE_ORIGIN}{_AUTHORITY_END}{_NORMALIZED_SUFFIX}"
)
_NORMALIZED_ROOT_RELATIVE_URL = quote(rf"\A(?=/(?!/)){_NORMALIZED_SUFFIX}")


def is_valid(url: str) -> Column:
    """Return whether the URL can be parsed. Relative and non-HTTP URLs are accepted.

    A URL is invalid if it has a control character before the fragment, a malformed `%` escape outside the query, a
    space in the authority, a non-numeric port, or a colon in the first segment of a scheme-less path.
    """
    return expr(f"{url} RLIKE {_SIMPLE_URL} OR {url} RLIKE {_VALID_URL}")


def scheme(url: str) -> Column:
    """Return the lowercase scheme; empty if missing, null for an invalid URL."""
    general_expr = f"replace({ascii_lower(_extract_component(url, 'scheme'))}, ':')"
    return expr(
        _if_valid(url, general_expr, if_plain=f"substring_index({url}, ':', 1)")
    )


def host(url: str) -> Column:
    """Return the authority without user info, preserving port and case; empty if missing, null for an invalid URL."""
    return expr(_extract_host_sql(url))


def has_http_scheme(url: str) -> Column:
    """Return whether the scheme is http or https, ignoring case."""
    return col(url).rlike(r"\A(?i)https?:")


def path(url: str) -> Column:
    """Return the raw path."""
    return expr(_extract_component(url, "path"))


def extract_path_and_query(url: str) -> Column:
    """Return the raw path and query string."""
    return expr(
        f"concat({_extract_component(url, 'path')}, {_extract_component(url, 'query')})"
    )


def decode_path(url: str) -> Column:
    """Return the percent-decoded path of a valid URL, or `/` if empty. Invalid UTF-8 bytes become U+FFFD."""
    decoded = f"""CASE
        WHEN _path = '' THEN '/'
        WHEN contains(_path, '%') THEN make_valid_utf8(string(unhex({_percent_decode_to_hex('_path')})))
        ELSE _path END"""
    return expr(let("_path", _extract_component(url, "path"), decoded))


def resolve_all(base: str, hrefs: str) -> Column:
    """Resolve each href against `base` to an absolute URL without a fragment; null where either is invalid.

    Follows RFC 3986 section 5.2, and also lowercases the scheme and re-encodes improperly encoded
    paths. The authority and query are left unchanged.
    """
    return expr(_resolve_all_sql(base, hrefs))


def resolve(base: str, href: str) -> Column:
    """Resolve a single href against `base`. See `resolve_all`."""
    return resolve_all(base, f"array({href})")[0]


def follow_redirects(url: str, locations: str) -> Column:
    """Return `url` followed by each location resolved against the previous URL; null from the first invalid hop on."""
    hop = _resolve_all_sql("element_at(_chain, -1)", "array(_location)")
    return expr(
        f"aggregate({locations}, array({url}), (_chain, _location) -> concat(_chain, {hop}))"
    )


def filter_in_scope(page_url: str, targets: str, cross_domain: bool) -> Column:
    """Keep the resolved targets on the same host as `page_url`, or all non-null targets if `cross_domain` is set."""
    if cross_domain:
        return array_compact(targets)
    return expr(
        let(
            "_home",
            _extract_host_sql(page_url),
            f"filter({targets}, _target -> {_extract_host_sql('_target')} = _home)",
        )
    )


def storage_key(url: str) -> Column:
    """Return the storage key: the URL without its scheme, with `index.html` appended to directory-like URLs."""
    key = """CASE
        WHEN endswith(_rest, '/') THEN concat(_rest, 'index.html')
        WHEN NOT contains(_rest, '.') THEN concat(_rest, '/index.html')
        ELSE _rest END"""
    return expr(
        let("_rest", f"regexp_replace({url}, '^(http://)?(https://)?', '')", key)
    )


def percent_encode_unprintable(url: str) -> Column:
    """Percent-encode every byte outside `!` to `~` as uppercase `%XX`, leaving the rest of the URL unchanged."""
    encoded = "if(_run RLIKE '^[!-~]', _run, regexp_replace(hex(_run), '..', '%$0'))"
    return expr(
        f"array_join(transform(regexp_extract_all({url}, '[!-~]+|[^!-~]+', 0), _run -> {encoded}), '')"
    )


def canonicalize_url(url: str) -> Column:
    """Return the canonical form of a valid HTTP URL.

    Ignores the scheme, user info, host case, default port, a trailing slash or `/index.html`, parameter order,
    `utm_` parameters and the fragment.
    """
    canonical_host = f"""if({url} RLIKE '^(?i)https',
        regexp_replace(_site, ':443\\\\z', ''), regexp_replace(_site, ':80\\\\z', ''))"""
    query_params = f"""array_sort(filter(split(substr({_extract_component(url, 'query')}, 2), '&'),
        _parameter -> _parameter != '' AND NOT startswith(_parameter, 'utm_')))"""
    return expr(
        f"""concat(
        {let('_site', ascii_lower(_extract_host_sql(url)), canonical_host)},
        regexp_replace({_extract_component(url, 'path')}, '/(index[.]html)?\\\\z', ''),
        {let('_kept', query_params, "if(size(_kept) = 0, '', concat('?', array_join(_kept, '&')))")})"""
    )


def _extract_component(url: str, name: str) -> str:
    prefix = "".join(
        _COMPONENT_PATTERNS[component]
        for component in takewhile(
            lambda component: component != name, _COMPONENT_PATTERNS
        )
    )
    return (
        f"regexp_extract({url}, {quote(f'{prefix}({_COMPONENT_PATTERNS[name]})')}, 1)"
    )


def _if_valid(url: str, general_expr: str, if_plain: str) -> str:
    return f"CASE WHEN {url} RLIKE {_SIMPLE_URL} THEN {if_plain} WHEN {url} RLIKE {_VALID_URL} THEN {general_expr} END"


def _extract_host_sql(url: str) -> str:
    simple_host = f"substring_index(substring_index({url}, '/', 3), '/', -1)"
    return _if_valid(url, f"regexp_extract({url}, {_HOST}, 1)", if_plain=simple_host)


def _resolve_all_sql(base: str, hrefs: str) -> str:
    origin = f"concat({ascii_lower(_extract_component(base, 'scheme'))}, {_extract_component(base, 'authority')})"
    targets = f"""transform({hrefs}, _href -> CASE
        WHEN _origin IS NULL THEN NULL
        WHEN _href RLIKE {_NORMALIZED_ROOT_RELATIVE_URL} THEN concat(_origin, substring_index(_href, '#', 1))
        WHEN _href RLIKE {_NORMALIZED_ABSOLUTE_URL} THEN substring_index(_href, '#', 1)
        WHEN _href RLIKE {_VALID_URL} THEN {_resolve_reference(base, '_href')} END)"""
    return let(
        "_origin",
        _if_valid(base, origin, if_plain=f"substring_index({base}, '/', 3)"),
        targets,
    )


def _resolve_reference(base: str, href: str) -> str:
    """Build SQL that resolves `href` against `base` per RFC 3986 section 5.2.2. Both URLs must be valid."""
    encoded_path = f"""if(_written RLIKE {_ENCODED_PATH} OR _url RLIKE {_OPAQUE_URL},
        _written, {_reencode_path('_written')})"""
    parsed_urls = f"""transform(array({base}, {href}), _url -> named_struct(
        'scheme', {ascii_lower(_extract_component('_url', 'scheme'))},
        'authority', {_extract_component('_url', 'authority')},
        'path', {let('_written', _extract_component('_url', 'path'), encoded_path)},
        'query', {_extract_component('_url', 'query')}))"""
    base_parts, href_parts = "_both[0]", "_both[1]"
    is_relative = f"({href_parts}.scheme = '' AND {href_parts}.authority = '')"
    merged_path = f"""CASE
        WHEN NOT {is_relative} OR startswith({href_parts}.path, '/') THEN {href_parts}.path
        WHEN {base_parts}.authority != '' AND {base_parts}.path = '' THEN concat('/', {href_parts}.path)
        ELSE concat(regexp_extract({base_parts}.path, '(?s)^.*/', 0), {href_parts}.path) END"""
    target = f"""concat(
        if({href_parts}.scheme = '', {base_parts}.scheme, {href_parts}.scheme),
        if({is_relative}, {base_parts}.authority, {href_parts}.authority),
        if({is_relative} AND {href_parts}.path = '',
           concat({base_parts}.path, if({href_parts}.query = '', {base_parts}.query, {href_parts}.query)),
           concat({_remove_dot_segments(merged_path)}, {href_parts}.query)))"""
    return let("_both", parsed_urls, target)


def _remove_dot_segments(raw_path: str) -> str:
    """Build SQL that removes dot segments (RFC 3986 section 5.2.4) by folding slash-prefixed segments in reverse."""
    dot_segment = quote(r"(?<![^/])\.\.?(?![^/])")
    leading_dots = quote(r"\A(?:\.\.?(?:/|\z))++")
    trailing_dots = quote(r"/\.\.?\z")
    prepared_path = f"regexp_replace(regexp_replace(_merged, {leading_dots}, ''), {trailing_dots}, '$0/')"
    normalized_path = f"""aggregate(
        reverse(regexp_extract_all({prepared_path}, '/[^/]*|[^/]+', 0)),
        named_struct('to_skip', 0, 'tail', ''),
        (_kept, _segment) -> CASE
            WHEN _segment = '/.' THEN _kept
            WHEN _segment = '/..' THEN named_struct('to_skip', _kept.to_skip + 1, 'tail', _kept.tail)
            WHEN _kept.to_skip > 0 THEN named_struct('to_skip', _kept.to_skip - 1, 'tail', _kept.tail)
            ELSE named_struct('to_skip', 0, 'tail', concat(_segment, _kept.tail)) END).tail"""
    return let(
        "_merged",
        raw_path,
        f"if(_merged RLIKE {dot_segment}, {normalized_path}, _merged)",
    )


def _percent_decode_to_hex(raw_path: str) -> str:
    """Build SQL that percent-decodes a path to uppercase hex, which preserves bytes that are not valid UTF-8."""
    return f"""array_join(transform(regexp_extract_all({raw_path}, '(?:{_ESCAPE})++|[^%]++', 0),
        _run -> hex(if(startswith(_run, '%'), unhex(replace(_run, '%')), binary(_run)))), '')"""


def _reencode_path(raw_path: str) -> str:
    return f"""array_join(transform(regexp_extract_all({_percent_decode_to_hex(raw_path)}, '..', 0), _byte ->
        if(contains({quote(_SAFE_PATH_CHARS)}, string(unhex(_byte))), string(unhex(_byte)), concat('%', _byte))), '')"""

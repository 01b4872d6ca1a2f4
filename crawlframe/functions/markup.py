"""Extract links, text and titles from HTML pages. Arguments are column names or SQL expressions.

A body may be binary or a string; it is decoded as UTF-8, with U+FFFD for invalid bytes. The patterns follow the
HTML5 tokenization rules, without tree repair. They are possessive and anchored where the previous match
ended, so even large or malformed pages are scanned in linear time and constant stack depth.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crawlframe.functions.entities import REPLACEMENT, decode_entities
from crawlframe.functions.sql import let, quote

# Elements whose content is parsed as text rather than markup: hidden by the browser, rendered verbatim,
# or rendered with entities decoded.
_HIDDEN_TAGS = ("script", "style", "noscript", "iframe", "noembed", "noframes")
_VERBATIM_TAGS = ("xmp", "plaintext")
_RCDATA_TAGS = ("title", "textarea")
_RAW_TEXT_TAGS = _HIDDEN_TAGS + _VERBATIM_TAGS + _RCDATA_TAGS

# Unicode's White_Space property. `str.isspace` also matches the four information separators, so exclude them.
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

# Token patterns. An unterminated quote, tag or comment extends to the end of the page. Doctypes, `<?...>`
# and end tags without a name are treated as comments, and a `<` that does not start markup is text.
_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?>"[^"]*"?|'[^']*'?|[^{_SPACE}>]*)"""
_ATTRIBUTE = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_ATTRIBUTES = rf"(?:[{_SPACE}]+|{_ATTRIBUTE}|/(?!>))*+"
_TAG = rf"</?+[a-z][^{_SPACE}/>]*+(?>>|{_ATTRIBUTES}(?:/?>|\z))"
_COMMENT = (
    r"<!--(?>-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?+)|<(?:[!?]|/(?=[^a-z]))[^>]*+>?+"
)
_TEXT = r"(?:[^<]+|<(?![a-z!?]|/.))++"

# After `<!--`, a script may contain a nested `<script>...</script>` that does not close the outer element.
_SCRIPT_LT = rf"<(?!/script{_NAME_END})"
_NESTED_SCRIPT = rf"<script{_NAME_END}(?:[^<\-]+|-(?!->)|{_SCRIPT_LT})*+(?:</script)?+"
_SCRIPT = rf"(?:[^<]+|<!(?=--)(?:[^<\-]+|-(?!->)|{_NESTED_SCRIPT}|{_SCRIPT_LT})*+|{_SCRIPT_LT})*+"


def _tag_open_pattern(*names: str) -> str:
    return rf"<(?:{'|'.join(names)}){_NAME_END}"


def _raw_element_pattern(name: str) -> str:
    """Build a regex that matches the start tag and content of a raw-text element."""
    content = {"script": _SCRIPT, "plaintext": ".*+"}.get(
        name, rf"(?:[^<]+|<(?!/{name}{_NAME_END}))*+"
    )
    return rf"{_tag_open_pattern(name)}{_ATTRIBUTES}/?>{content}"


def _to_sql_pattern(regex: str) -> str:
    return quote(f"(?is){regex}")


# A two-letter lookahead rejects most tags before trying all ten tag names.
_RAW_TAG_LOOKAHEAD = rf"(?=<[{''.join(name[0] for name in _RAW_TEXT_TAGS)}][{''.join(name[1] for name in _RAW_TEXT_TAGS)}])"
_RAW_ELEMENT = (
    rf"{_RAW_TAG_LOOKAHEAD}(?:{'|'.join(map(_raw_element_pattern, _RAW_TEXT_TAGS))})"
)
_TOKEN = rf"(?>{_TEXT}|{_RAW_ELEMENT}|{_TAG}|{_COMMENT})"
_RAW_START_TAG = (
    rf"{_RAW_TAG_LOOKAHEAD}{_tag_open_pattern(*_RAW_TEXT_TAGS)}{_ATTRIBUTES}/?>"
)
_ANCHOR_TAG = rf"{_tag_open_pattern('a')}{_ATTRIBUTES}>"
_UP_TO_ANCHOR = rf"\G(?:(?!{_tag_open_pattern('a')}){_TOKEN})*+"

# A self-closing or truncated anchor is matched by the last alternative and captures nothing.
_ANCHOR_TAGS = _to_sql_pattern(rf"{_UP_TO_ANCHOR}(?:({_ANCHOR_TAG})|{_TAG})")
_ANCHOR_ELEMENTS = _to_sql_pattern(
    rf"{_UP_TO_ANCHOR}(?:({_ANCHOR_TAG}(?:(?!</?a{_NAME_END}){_TOKEN})*+)|{_TAG})"
)

# Applied to concatenated anchor tags. The value is captured without its quotes, and is empty for a bare `href`.
_HREF_NAME = rf"href(?=[{_SPACE}/>=])"
_UP_TO_HREF = rf"\G(?:[{_SPACE}/>]++|(?!{_HREF_NAME}){_ATTRIBUTE})*+"
_BARE_VALUE = rf"""(?<=")[^"]*|(?<=')[^']*|(?<=href)|[^{_SPACE}>]*"""
_HREF_VALUES = _to_sql_pattern(
    rf"""{_UP_TO_HREF}{_HREF_NAME}(?:{_EQUALS}["']?+)?+({_BARE_VALUE})["']?+"""
)

_TEXT_TOKENS = _to_sql_pattern(
    rf"\G(?:(?!{_RAW_START_TAG})(?>{_TAG}|{_COMMENT}))*+({_TEXT}|{_RAW_ELEMENT})"
)
_FIRST_TITLE = _to_sql_pattern(
    rf"\A(?:(?!{_tag_open_pattern('title')}){_TOKEN})*+({_raw_element_pattern('title')})"
)
_LEADING_TAG = _to_sql_pattern(rf"\A{_TAG}")
_SINGLE_TAG = _to_sql_pattern(rf"\A{_TAG}\z")
_IS_RAW_TEXT = _to_sql_pattern(r"\A<[a-z]")
_IS_HIDDEN = _to_sql_pattern(rf"\A{_tag_open_pattern(*_HIDDEN_TAGS)}")
_IS_UNDECODED = _to_sql_pattern(
    rf"\A{_tag_open_pattern(*_HIDDEN_TAGS, *_VERBATIM_TAGS)}"
)

# Matches a run of whitespace, except a single space before an ASCII word, which needs no replacement.
_COLLAPSIBLE_WHITESPACE = quote(r"(?! [!-~])\p{IsWhite_Space}+")


def decode_html(body: str) -> Column:
    """Decode the entire body as text, including markup."""
    return expr(_decode_html_sql(body))


def extract_hrefs(body: str) -> Column:
    """Extract every `href` of every `<a>` start tag in document order, decoded, untrimmed and keeping duplicates."""
    return expr(
        _extract_hrefs_sql(
            f"array_join(regexp_extract_all({_decode_html_sql(body)}, {_ANCHOR_TAGS}, 1), '')"
        )
    )


def extract_anchors(body: str) -> Column:
    """Extract one `(hrefs, text)` struct per `<a>` start tag, with the visible text up to the next anchor tag."""
    start_tag = f"regexp_extract(_element, {_LEADING_TAG}, 0)"
    return expr(
        f"""transform(
        array_remove(regexp_extract_all({_decode_html_sql(body)}, {_ANCHOR_ELEMENTS}, 1), ''),
        _element -> named_struct('hrefs', {_extract_hrefs_sql(start_tag)}, 'text', {_extract_visible_text_sql('_element')}))"""
    )


def extract_full_text(body: str) -> Column:
    """Concatenate all text tokens, including scripts and styles, each trimmed and followed by one space."""
    tokens = f"filter({_extract_text_tokens(_decode_html_sql(body))}, _token -> NOT _token RLIKE {_SINGLE_TAG})"
    padded_token = (
        f"concat(btrim({_decode_token_text('_token')}, {quote(_WHITE_SPACE)}), ' ')"
    )
    return expr(f"array_join(transform({tokens}, _token -> {padded_token}), '')")


def extract_visible_text(body: str) -> Column:
    """Extract the visible text, including the title, with whitespace collapsed."""
    return expr(_extract_visible_text_sql(_decode_html_sql(body)))


def extract_title(body: str) -> Column:
    """Extract the first title with whitespace collapsed, or an empty string if there is none."""
    element = f"regexp_extract({_decode_html_sql(body)}, {_FIRST_TITLE}, 1)"
    return expr(
        _collapse_whitespace(let("_token", element, _decode_token_text("_token")))
    )


def _decode_html_sql(body: str) -> str:
    return f"make_valid_utf8(string({body}))"


def _extract_hrefs_sql(anchor_tags: str) -> str:
    values = f"regexp_extract_all({_replace_nul(_normalize_newlines(anchor_tags))}, {_HREF_VALUES}, 1)"
    return (
        f"transform({values}, _value -> {decode_entities('_value', in_attribute=True)})"
    )


def _extract_text_tokens(html: str) -> str:
    """Build SQL that extracts text tokens. Raw-text tokens keep their start tag, which determines their decoding."""
    return f"regexp_extract_all({html}, {_TEXT_TOKENS}, 1)"


def _decode_token_text(token: str) -> str:
    raw_content = _replace_nul(f"regexp_replace({token}, {_LEADING_TAG}, '')")
    content = _normalize_newlines(
        f"if({token} RLIKE {_IS_RAW_TEXT}, {raw_content}, {token})"
    )
    return let(
        "_content",
        content,
        f"if({token} RLIKE {_IS_UNDECODED}, _content, {decode_entities('_content')})",
    )


def _extract_visible_text_sql(html: str) -> str:
    visible_tokens = (
        f"filter({_extract_text_tokens(html)}, _token -> NOT _token RLIKE {_IS_HIDDEN})"
    )
    return _collapse_whitespace(
        f"array_join(transform({visible_tokens}, _token -> {_decode_token_text('_token')}), ' ')"
    )


def _collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, {_COLLAPSIBLE_WHITESPACE}, ' '))"


def _normalize_newlines(text: str) -> str:
    return rf"replace(replace({text}, '\r\n', '\n'), '\r', '\n')"


def _replace_nul(text: str) -> str:
    return f"replace({text}, chr(0), '{REPLACEMENT}')"

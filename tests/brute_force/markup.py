"""An HTML5 tokenizer that scans a page one character at a time."""

import re
from collections.abc import Iterator
from functools import cache
from html.entities import html5
from string import ascii_letters
from typing import NamedTuple

import regex

WHITESPACE = "\t\n\f "
HIDDEN_TAGS = {"script", "style", "noscript", "iframe", "noembed", "noframes"}
UNDECODED_TAGS = HIDDEN_TAGS | {"xmp", "plaintext"}
RAW_TEXT_TAGS = UNDECODED_TAGS | {"title", "textarea"}


class Token(NamedTuple):
    """An HTML token whose `kind` is start, end, empty (self-closing) or text.

    For text tokens, `name` is the enclosing raw-text element, if any.
    """

    kind: str
    name: str
    text: str = ""
    attributes: tuple = ()


def extract_hrefs(body: bytes) -> list[str]:
    return [href for hrefs, _ in extract_anchors(body) for href in hrefs]


def extract_anchors(body: bytes) -> list[tuple[list[str], str]]:
    anchors, anchor_tokens = [], []
    for token in tokens(body):
        if token.kind != "text" and token.name == "a":
            anchor_tokens = []
            if token.kind == "start":
                anchors.append(
                    (
                        [value for name, value in token.attributes if name == "href"],
                        anchor_tokens,
                    )
                )
        anchor_tokens.append(token)
    return [(hrefs, _join_visible_text(content)) for hrefs, content in anchors]


def extract_full_text(body: bytes) -> str:
    trim_pattern = r"\A\p{White_Space}+|\p{White_Space}+\Z"
    return "".join(
        regex.sub(trim_pattern, "", token.text) + " "
        for token in tokens(body)
        if token.kind == "text"
    )


def extract_visible_text(body: bytes) -> str:
    return _join_visible_text(tokens(body))


def extract_title(body: bytes) -> str:
    for index, token in enumerate(tokens(body)):
        if token.name == "title" and token.kind != "end":
            return _join_visible_text(tokens(body)[index + 1 : index + 2])
    return ""


@cache
def tokens(body: bytes) -> list[Token]:
    return list(
        _tokenize(
            body.decode(errors="replace").replace("\r\n", "\n").replace("\r", "\n")
        )
    )


def _join_visible_text(token_list: list[Token]) -> str:
    text = " ".join(token.text for token in token_list if token.name not in HIDDEN_TAGS)
    return " ".join(regex.findall(r"\P{White_Space}+", text))


def _tokenize(page: str) -> Iterator[Token]:
    pos = text_start = 0
    while pos < len(page):
        lookahead = page[pos + 1 : pos + 3]
        if (
            page[pos] != "<"
            or lookahead in ("", "/")
            or lookahead[0] not in ascii_letters + "!?/"
        ):
            pos += 1
            continue
        if text_start < pos:
            yield Token("text", "", _decode_entities(page[text_start:pos]))
        if lookahead.removeprefix("/")[0] in ascii_letters:
            tag, pos = _read_tag(page, pos)
            if tag:
                yield tag
            if tag and tag.kind != "end" and tag.name in RAW_TEXT_TAGS:
                start = pos
                pos = _find_raw_text_end(page, pos, tag.name)
                if content := page[start:pos].replace("\0", "\ufffd"):
                    yield Token(
                        "text",
                        tag.name,
                        (
                            content
                            if tag.name in UNDECODED_TAGS
                            else _decode_entities(content)
                        ),
                    )
        else:
            pos = _find_comment_end(page, pos)
        text_start = pos
    if text_start < len(page):
        yield Token("text", "", _decode_entities(page[text_start:]))


def _find_comment_end(page: str, pos: int) -> int:
    delimiters = (
        [("-->", pos + 2), ("--!>", pos + 4)]
        if page.startswith("<!--", pos)
        else [(">", pos)]
    )
    ends = [
        page.find(delimiter, start) + len(delimiter)
        for delimiter, start in delimiters
        if delimiter in page[start:]
    ]
    return min(ends, default=len(page))


def _read_tag(page: str, pos: int) -> tuple[Token | None, int]:
    def scan_until(delimiters: str, start: int) -> int:
        while page[start] not in delimiters:
            start += 1
        return start

    def skip_whitespace(start: int) -> int:
        while page[start] in WHITESPACE:
            start += 1
        return start

    kind, start = ("end", pos + 2) if page[pos + 1] == "/" else ("start", pos + 1)
    attributes = []
    try:
        pos = scan_until(WHITESPACE + "/>", start)
        name = page[start:pos].encode().lower().decode()
        while page[pos] != ">":
            if page[pos] in WHITESPACE + "/":
                if page.startswith("/>", pos) and kind == "start":
                    kind = "empty"
                pos += 1
                continue
            start, pos = pos, scan_until(WHITESPACE + "/>=", pos + 1)
            key, value = page[start:pos].encode().lower().decode(), ""
            if page[skip_whitespace(pos)] == "=":
                start = skip_whitespace(skip_whitespace(pos) + 1)
                if page[start] in "\"'":
                    pos = scan_until(page[start], start + 1) + 1
                    value = page[start + 1 : pos - 1]
                else:
                    pos = scan_until(WHITESPACE + ">", start)
                    value = page[start:pos]
            attributes.append(
                (
                    key,
                    _decode_entities(value.replace("\0", "\ufffd"), in_attribute=True),
                )
            )
    except IndexError:
        return None, len(page)
    return Token(kind, name, attributes=tuple(attributes)), pos + 1


def _find_raw_text_end(page: str, start: int, name: str) -> int:
    def has_tag(prefix: str, pos: int) -> bool:
        end = pos + len(prefix)
        return (
            page[pos:end].lower() == prefix
            and end < len(page)
            and page[end] in WHITESPACE + "/>"
        )

    escape_level = 0
    for pos in range(start, len(page) if name != "plaintext" else 0):
        if has_tag(f"</{name}", pos):
            if escape_level < 2:
                return pos
            escape_level = 1
        elif name == "script" and escape_level == 0 and page.startswith("<!--", pos):
            escape_level = 1
        elif escape_level == 1 and has_tag("<script", pos):
            escape_level = 2
        elif page.startswith("-->", pos):
            escape_level = 0
    return len(page)


def _decode_entities(text: str, in_attribute: bool = False) -> str:
    def decode_entity(match: re.Match) -> str:
        if match["name"] is None:
            code_point = (
                int(match["hex"], 16) if match["hex"] else int(match["decimal"])
            )
            if (
                code_point == 0
                or code_point > 0x10FFFF
                or 0xD800 <= code_point <= 0xDFFF
            ):
                return "\ufffd"
            return (
                128 <= code_point < 160
                and bytes([code_point]).decode("cp1252", "ignore")
            ) or chr(code_point)
        raw_name = match["name"]
        for length in range(len(raw_name), 0, -1):
            if (name := raw_name[:length]) in html5:
                next_is_alnum_or_equals = re.match(
                    "[=A-Za-z0-9]", text[match.start() + 1 + length :]
                )
                if in_attribute and not name.endswith(";") and next_is_alnum_or_equals:
                    break
                return html5[name] + raw_name[length:]
        return match[0]

    entity_pattern = r"&(?:#[xX](?P<hex>[0-9A-Fa-f]+);?|#(?P<decimal>[0-9]+);?|(?P<name>[A-Za-z0-9]+;?))"
    return re.sub(entity_pattern, decode_entity, text)

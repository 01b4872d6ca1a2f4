"""Decode HTML5 character entities in SQL, so page parsing runs entirely in the JVM."""

from functools import cache
from html.entities import html5
from zlib import crc32

from crawlframe.functions.sql import let, quote

REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# Lookup in a Spark map literal is linear, so the roughly 2,000 entity names are hashed into small buckets.
_NAME_BUCKETS = 256

_NUMERIC_ENTITY = quote(r"\A&#(?:[xX]0*([0-9A-Fa-f]++)|0*([0-9]++));?")
_TERMINATED_ENTITY = quote(r"\A&([A-Za-z0-9]++;)")
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)

# Code points 128 to 159 are decoded as Windows-1252 where that encoding defines them.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def decode_entities(text: str, in_attribute: bool = False) -> str:
    """Build SQL that decodes the entities in `text`, a column or lambda variable, in a single pass.

    In an attribute, a named entity without a semicolon is not decoded when followed by `=`, a letter or a digit,
    which preserves query strings such as `?a=1&copy=2`.
    """
    legacy_pattern = quote(
        rf"\A&((?>{_LEGACY_ENTITY_NAMES}))"
        + ("(?![=A-Za-z0-9])" if in_attribute else "")
    )
    decoded_named_entity = f"""aggregate(
        array(regexp_extract(_piece, {_TERMINATED_ENTITY}, 1), regexp_extract(_piece, {legacy_pattern}, 1)),
        string(NULL),
        (_decoded, _name) -> if(_decoded IS NOT NULL OR _name = '', _decoded,
            concat({_decode_named_entity('_name')}, substr(_piece, length(_name) + 2))))"""
    decoded_segments = f"""transform(regexp_extract_all({text}, '&[^&]*+|[^&]++', 0), _piece -> CASE
        WHEN NOT startswith(_piece, '&') THEN _piece
        WHEN startswith(_piece, '&amp;') THEN concat('&', substr(_piece, 6))
        WHEN _piece RLIKE {_NUMERIC_ENTITY}
            THEN concat({_decode_numeric_entity('_piece')}, regexp_replace(_piece, {_NUMERIC_ENTITY}, ''))
        ELSE coalesce({decoded_named_entity}, _piece) END)"""
    return f"if(contains({text}, '&'), array_join({decoded_segments}, ''), {text})"


@cache
def _decode_named_entity(name: str) -> str:
    """Build SQL that decodes a named entity, returning null for an unknown name."""
    buckets: list[list[str]] = [[] for _ in range(_NAME_BUCKETS)]
    for entity_name, characters in html5.items():
        buckets[crc32(entity_name.encode()) % _NAME_BUCKETS].append(
            f"{entity_name}={characters.encode().hex()}"
        )
    bucket_literals = ", ".join(quote(",".join(bucket)) for bucket in buckets)
    bucket = f"elt(int(crc32({name}) % {_NAME_BUCKETS}) + 1, {bucket_literals})"
    return f"string(unhex(try_element_at(str_to_map({bucket}, ',', '='), {name})))"


def _decode_numeric_entity(segment: str) -> str:
    """Build SQL that decodes the numeric entity at the start of `segment`."""
    # Eight significant digits already exceed the Unicode range in either base; truncate there to avoid overflow.
    code_point = f"""bigint(if({segment} RLIKE '^&#[xX]',
        conv(substr(regexp_extract({segment}, {_NUMERIC_ENTITY}, 1), 1, 8), 16, 10),
        substr(regexp_extract({segment}, {_NUMERIC_ENTITY}, 2), 1, 8)))"""
    # Prepend a byte order mark (BOM) so the decoder does not strip a literal U+FEFF as the BOM.
    character = f"""CASE
        WHEN _code = 0 OR _code > {0x10FFFF} OR (_code >= {0xD800} AND _code <= {0xDFFF}) THEN '{REPLACEMENT}'
        WHEN _code >= 128 AND _code < 160 THEN substr({quote(_WINDOWS_1252)}, int(_code) - 127, 1)
        ELSE decode(unhex(concat('0000FEFF', lpad(hex(_code), 8, '0'))), 'UTF-32') END"""
    return let("_code", code_point, character)

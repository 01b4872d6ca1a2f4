"""Apply a user-defined page parser to a DataFrame."""

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from crawlframe.functions.sql import evaluate_once

Parser = Callable[[bytes | None], tuple[str, Sequence[str]]]

_RESULT_SCHEMA = "failed boolean, text string, links array<string>, error string"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "failed": pa.bool_(),
        "text": pa.string(),
        "links": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


def parse_with(pages: DataFrame, parser: Parser, body_col: str = "body") -> DataFrame:
    """Run `parser` on the bytes of `body_col`, replacing that column with `failed`, `text`, `links` and `error`.

    If the parser raises or returns anything other than `(text, links)`, the page is flagged with the
    error message and the job continues.
    """
    parsed = evaluate_once(pages, **{body_col: run_parser(parser, body_col)})
    return parsed.select(*pages.drop(body_col).columns, f"{body_col}.*")


def run_parser(parser: Parser, body_col: str = "body") -> Column:
    """Return the output fields of `parse_with` as a single struct column."""

    def parse_page(content: bytes | None) -> pa.StructScalar:
        try:
            text, links = parser(content)
            return pa.scalar((False, text, list(links), None), _ARROW_RESULT_TYPE)
        except Exception as error:
            return pa.scalar((True, None, [], repr(error)), _ARROW_RESULT_TYPE)

    @arrow_udf(_RESULT_SCHEMA)
    def parse_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(content.as_py()) for content in contents], _ARROW_RESULT_TYPE
        )

    return parse_batch(col(body_col).cast("binary"))


def title_and_quoted_hrefs(content: bytes | None) -> tuple[str, list[str]]:
    """Extract the title and double-quoted hrefs from machine-generated HTML. Rejects missing or truncated pages."""
    if content is None or b"</html>" not in content:
        raise ValueError("the page is missing or has no closing </html>")
    html = content.decode(errors="replace")
    title, closing_tag, _ = html.partition("<title>")[2].partition("</title>")
    return title if closing_tag else "", re.findall(r'href="([^"]*)"', html)

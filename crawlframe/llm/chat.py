"""Format conversations as training text using only Spark SQL.

    <turn role="user">What is this?<image 1></turn>
    <turn role="assistant">A heron.</turn>

Each turn contains typed parts. Text is rendered inline; an image, audio clip or document becomes a numbered
placeholder and an entry in the conversation's attachments. Text that could be mistaken for a marker is escaped by
inserting a backslash after its `<`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from crawlframe.functions.sql import evaluate_once, let

#: `type` is `text`, `image`, `audio` or `document`. Fields that do not apply to that type are null.
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_ATTACHMENT_TYPES = ("image", "audio", "document")
_TURN_START = '<turn role="'
_ROLE_END = '">'
_TURN_END = "</turn>\n"

# Matches `<` before a marker name, before a backslash, or in a suffix that the next part could extend into a marker.
_NEEDS_ESCAPE = rf"<(?=\\|/?(?:turn|{'|'.join(_ATTACHMENT_TYPES)}|[a-z]*+\z))"


@dataclass(frozen=True)
class PartVisitor:
    """Converts each part type to a piece struct. The fields configure the model's token cost for attachments.

    Subclass to customize the rules. An attachment with a missing or invalid size counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Convert a part to a `make_piece` struct. Null parts and null or unknown types are treated as text."""
        piece = self.text(part)
        for attachment_type in _ATTACHMENT_TYPES:
            piece = when(
                part["type"] == attachment_type, getattr(self, attachment_type)(part)
            ).otherwise(piece)
        return piece

    def text(self, part: Column) -> Column:
        return make_piece("text", text=escape(coalesce(part["text"], lit(""))))

    def image(self, part: Column) -> Column:
        n_tiles = _ceil_to_positive_int(
            part["width"] / self.tile_pixels
        ) * _ceil_to_positive_int(part["height"] / self.tile_pixels)
        return make_piece(
            "image", uri=part["uri"], n_tokens=n_tiles * self.tokens_per_tile
        )

    def audio(self, part: Column) -> Column:
        return make_piece(
            "audio",
            uri=part["uri"],
            n_tokens=_ceil_to_positive_int(part["seconds"]) * self.tokens_per_second,
        )

    def document(self, part: Column) -> Column:
        return make_piece(
            "document",
            uri=part["uri"],
            n_tokens=_ceil_to_positive_int(part["pages"]) * self.tokens_per_page,
        )


def make_piece(
    piece_type: str,
    text: Column | None = None,
    uri: Column | None = None,
    n_tokens: Column | None = None,
) -> Column:
    """Build the struct a visitor returns, with either `text` or an attachment's `uri` and `n_tokens`."""
    return struct(
        lit(piece_type).alias("type"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(n_tokens).cast("bigint").alias("n_tokens"),
    )


def to_text_parts(text: str) -> Column:
    """Wrap a plain text column in a single-element array of parts."""
    return array(struct(lit("text"), col(text), *[lit(None)] * 5).cast(PART_TYPE))


def format_conversations(
    turns: DataFrame,
    parts: Column | str = "parts",
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Aggregate turns into `(conv_id, text, loss_spans, attachments, attachment_tokens)` rows.

    Reads `conv_id`, `turn`, `role` and `parts`, an array of `PART_TYPE`; other columns are ignored. `loss_spans`
    holds the `(start, length)` of each text part from `trained_role`, in code points with zero-based offsets.
    `attachments` holds `(number, type, uri, start, n_tokens)` structs.

    Turns are ordered by `turn` with nulls last, breaking ties by role and content. Duplicate rows are kept. A null
    role, text or parts array is treated as empty. Rows with a null `conv_id` form one conversation, and empty input
    returns no rows. Invalid UTF-8 bytes in text are replaced with U+FFFD.

    Conversations are never truncated, so each must fit in one string. For unbounded conversations, set
    `turns_per_row` to split them across rows and tasks: each `segment` covers a range of that many turn numbers
    and is formatted independently.
    """
    segment_cols = (
        {"segment": expr(f"turn DIV {turns_per_row}")} if turns_per_row else {}
    )
    keys = ["conv_id", *segment_cols]
    conv_window = Window.partitionBy(keys)
    numbered_turns = (
        turns.withColumns(segment_cols)
        .select(
            *keys,
            "turn",
            coalesce("role", lit("")).alias("role"),
            coalesce(transform(parts, visitor.visit), array()).alias("pieces"),
        )
        .withColumn(
            "turn_no",
            row_number().over(
                conv_window.orderBy(asc_nulls_last("turn"), "role", "pieces")
            ),
        )
    )
    start_marker = make_piece(
        "marker", concat(lit(_TURN_START), url_encode("role"), lit(_ROLE_END))
    )
    wrapped_pieces = concat(
        array(start_marker), "pieces", array(make_piece("marker", lit(_TURN_END)))
    )

    running_window = conv_window.orderBy("turn_no", "piece_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_attachment = col("type").isin(*_ATTACHMENT_TYPES)
    pieces_with_offsets = (
        numbered_turns.select(
            *keys,
            "turn_no",
            "role",
            posexplode(wrapped_pieces).alias("piece_no", "piece"),
        )
        .select(*keys, "turn_no", "piece_no", "role", "piece.*")
        .withColumn("number", count_if(is_attachment).over(running_window))
        .withColumn(
            "text", coalesce("text", format_string("<%s %d>", "type", "number"))
        )
        .withColumn("length", length("text"))
        .withColumn(
            "start", (F.sum("length").over(running_window) - col("length")).cast("int")
        )
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(
            collect_list(when(condition & (col("length") > 0), struct(*fields)))
        )

    return pieces_with_offsets.groupBy(keys).agg(
        array_join(collect_sorted(lit(True), "start", "text")["text"], "").alias(
            "text"
        ),
        collect_sorted(
            (col("type") == "text") & (col("role") == trained_role), "start", "length"
        ).alias("loss_spans"),
        collect_sorted(
            is_attachment, "number", "type", "uri", "start", "n_tokens"
        ).alias("attachments"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("attachment_tokens"),
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and digests for reconciliation with the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the output of
    `extract_loss_text`.
    """
    return evaluate_once(
        formatted, turns=parse_turns(), loss=extract_loss_text()
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )


def parse_turns(text: str = "text") -> Column:
    """Parse a formatted conversation into unescaped `(role, text)` structs, keeping attachment placeholders."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(_TURN_START) + 1)), _ROLE_END, 2)
        return struct(
            url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(text, _TURN_END), ""), parse_turn)


def extract_loss_text(text: str = "text", spans: str = "loss_spans") -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""
    # UTF-32 is fixed-width, so each slice is O(span length). Prepending a BOM preserves a leading BOM in the span.
    slice_sql = "decode(concat(X'0000FEFF', substr(_wide, 4 * _span.start + 1, 4 * _span.length)), 'UTF-32')"
    span_texts_sql = let(
        "_wide",
        f"encode({text}, 'UTF-32')",
        f"transform({spans}, _span -> {slice_sql})",
    )
    return array_join(transform(expr(span_texts_sql), unescape), "")


def escape(text: Column) -> Column:
    """Escape text so that it cannot be parsed as a marker."""
    return regexp_replace(text, _NEEDS_ESCAPE, r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return replace(text, lit("<\\"), lit("<"))


def _ceil_to_positive_int(size: Column) -> Column:
    """Round `size` up to an integer, defaulting to 1 if it is null or outside [1, 2**31]."""
    return when(size.between(1, 2**31), ceil(size)).otherwise(1)

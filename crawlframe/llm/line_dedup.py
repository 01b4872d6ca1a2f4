"""Exact and near-duplicate line removal across a corpus, implemented in pure Spark SQL.

Near duplicates are found with a partition-based similarity join (Li, Deng, Wang and Feng, 2011). Each line is indexed
by `max_edits + 1` segments, at least one of which is unchanged by `max_edits` edits. Each line probes the indexes for
similar lengths at the few offsets that segment could have shifted to, and the candidates are then verified.

The join runs on hashes first. Text is fetched only for lines with a bucket collision.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, expr, first, length, lit

from crawlframe.functions.sql import evaluate_once, let
from crawlframe.llm.edit_distance import common_prefix_length, within_edit_distance
from crawlframe.llm.frames import (
    DOCUMENT_KEY,
    join_on_expressions,
    select_keyed_texts,
    prompt_shuffle_cleanup,
)
from crawlframe.operators.skew import skew_join, prefilter_by_keys
from crawlframe.sources.scratch import materialize, materialize_with_metrics
from crawlframe.sources.tables import repartition_small_scan

_LINES = r"split(text, '\n')"
_LINE_POSITION = "struct(doc_rank, text_hash, line_no)"
_DIGEST_COLUMNS = ("digest_low", "digest_high")

# Each word flips one bit. At worst an edit replaces two words with one, so it changes at most three bits.
_WORD_SKETCH = "aggregate(split(line, ' '), 0L, (_bits, _word) -> _bits ^ shiftleft(1L, hash(_word)))"

# Prefiltered pairs are much cheaper to compare, so their bucket size limit is multiplied by this factor.
_PREFILTER_BUCKETS = 4


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 30, bucket_limit: int = 128
) -> DataFrame:
    """Remove duplicate lines from `text` and add their zero-based line numbers as `removed_lines`.

    A line is removed if it equals an earlier input line or, when both have at least `min_chars` code points, is
    within `max_edits` edits of it. Lines are ordered by `doc_id`, then by position within the document.

    All rows are returned. Blank lines are kept, so null and empty texts are unchanged. Lines are compared in full,
    regardless of length. Null ids sort last, different texts with the same id are ordered deterministically, and rows
    with the same id and text are treated as one document and get the same result. Empty input returns no rows, and an
    existing `removed_lines` column is overwritten. `bucket_limit` affects only the query plan.
    """
    texts = select_keyed_texts(docs)
    occurrences = (
        texts.selectExpr(*DOCUMENT_KEY, f"posexplode({_LINES}) AS (line_no, line)")
        .where(btrim("line", lit(" \t\v\f\r")) != "")
        .selectExpr(
            f"{_LINE_POSITION} AS place",
            "line",
            "xxhash64(line) AS digest_low",
            "xxhash64(1, line) AS digest_high",
        )
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        distinct_lines = materialize(
            _aggregate_distinct_lines(occurrences, max_edits, min_chars)
        )
        entries = materialize(
            _join_line_text(
                materialize(_find_bucket_collisions(distinct_lines, max_edits)),
                texts,
                max_edits,
            )
        )
        near_duplicates = _find_near_duplicates(entries, max_edits, bucket_limit)

    first_occurrences = distinct_lines.where("n_copies > 1").selectExpr(
        *_DIGEST_COLUMNS, "place AS first"
    )
    exact_duplicates = (
        skew_join(occurrences.drop("line"), first_occurrences, _DIGEST_COLUMNS)
        .where("place > first")
        .select("place")
    )
    duplicates_by_doc = (
        exact_duplicates.union(near_duplicates).select("place.*").groupBy(*DOCUMENT_KEY)
    )
    annotated_docs = join_on_expressions(
        docs,
        duplicates_by_doc.agg(
            expr("sort_array(collect_set(line_no)) AS removed_lines")
        ),
        **DOCUMENT_KEY,
    )
    retained_lines_sql = let(
        "_all",
        _LINES,
        "transform(array_except(sequence(0, size(_all) - 1), removed_lines), _no -> _all[_no])",
    )
    return annotated_docs.withColumns(
        {
            "text": expr(
                rf"if(removed_lines IS NULL, text, array_join({retained_lines_sql}, '\n'))"
            ),
            "removed_lines": expr("coalesce(removed_lines, array())"),
        }
    )


def _aggregate_distinct_lines(
    occurrences: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each distinct line's digest, earliest `place`, `n_copies` and the `buckets` of its `_probe_substrings`."""
    lines = _with_segment_widths(
        occurrences.selectExpr("*", "0L AS scope", "line AS rest"), max_edits
    )
    buckets_sql = ", ".join(bucket for bucket, _, _ in _probe_substrings(max_edits))
    hashed_lines = lines.withColumn(
        "buckets", expr(f"if(n_rest >= {min_chars}, array({buckets_sql}), NULL)")
    )
    return hashed_lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("place").alias("place"),
        count("*").alias("n_copies"),
        first("buckets").alias("buckets"),
    )


def _find_bucket_collisions(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Collect, per document, the `(line_no, slot)` of substrings whose bucket holds a segment and another entry."""
    entries = distinct_lines.selectExpr(
        "place.*", "posexplode(buckets) AS (slot, bucket)"
    ).where("bucket IS NOT NULL")
    bucket_stats = entries.groupBy("bucket").agg(
        expr(f"count(*) > 1 AND min(slot) <= {max_edits} AS is_shared")
    )
    collisions = skew_join(
        entries, bucket_stats.where("is_shared").select("bucket"), "bucket", "left_semi"
    )
    return collisions.groupBy(*DOCUMENT_KEY).agg(
        expr("collect_list(struct(line_no, slot)) AS wanted")
    )


def _join_line_text(
    collisions: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Join bucket collisions to their line text and return them as index entries."""
    selected_lines_sql = "transform(wanted, _it -> struct(_it.line_no AS line_no, _it.slot AS slot, _all[_it.line_no] AS line))"
    lines = (
        skew_join(
            prefilter_by_keys(texts, collisions, *DOCUMENT_KEY),
            collisions,
            list(DOCUMENT_KEY),
        )
        .selectExpr(*DOCUMENT_KEY, f"inline({let('_all', _LINES, selected_lines_sql)})")
        .selectExpr(
            f"struct({_LINE_POSITION} AS place, length(line) AS n_chars, {_WORD_SKETCH} AS sketch, line AS text) AS line",
            *(
                "slot",
                "0L AS scope",
                "line AS rest",
                "true AS indexed",
                "true AS probing",
            ),
        )
    )
    return _entries(lines, max_edits, "slice({}, slot + 1, 1)")


def _find_near_duplicates(
    entries: DataFrame, max_edits: int, bucket_limit: int
) -> DataFrame:
    """Return the `place` of each line that is a near duplicate of an earlier line in one of its buckets.

    Templated lines can make buckets arbitrarily large. A probe is verified against only a few lengths, so a bucket
    is oversized if it has too many lines of the same length. Near duplicates remain near duplicates once their shared
    segment is removed, so oversized buckets are searched by repeating the join on the `rest` of their lines.
    """
    duplicate_dfs = []
    while True:
        bucket_sizes = (
            entries.where("indexed AND width > 0")
            .groupBy("bucket", "line.n_chars")
            .count()
        )
        large_buckets = bucket_sizes.where(
            col("count") > bucket_limit * (_PREFILTER_BUCKETS if duplicate_dfs else 1)
        ).select("bucket")
        large_buckets, metrics = materialize_with_metrics(
            large_buckets, n_crowded="count(*)"
        )
        small_bucket_entries = (
            skew_join(entries, large_buckets, "bucket", "left_anti")
            if metrics["n_crowded"]
            else entries
        )
        duplicate_dfs.append(
            _verify_candidates(
                small_bucket_entries, max_edits, is_narrowed=bool(duplicate_dfs)
            )
        )
        if not metrics["n_crowded"]:
            return reduce(DataFrame.union, duplicate_dfs)
        pruned_entries = materialize(
            _prune_large_buckets(
                skew_join(entries, large_buckets, "bucket", "left_semi"), max_edits
            )
        )
        duplicate_dfs.append(pruned_entries.where("is_repeat").select("line.place"))
        pending_scopes = pruned_entries.where("probing").select("scope").distinct()
        entries = materialize(
            _entries(
                skew_join(
                    repartition_small_scan(pruned_entries),
                    pending_scopes,
                    "scope",
                    "left_semi",
                ),
                max_edits,
            )
        )


def _verify_candidates(
    entries: DataFrame, max_edits: int, is_narrowed: bool
) -> DataFrame:
    """Verify candidates with a semi-join, so each probe stops at its first match and no pairs are emitted."""
    columns = ["bucket", "line"]
    match_condition = _is_near_duplicate("line", "other_line", max_edits)
    if is_narrowed:
        columns.append("rest")
        may_be_earlier = "other_line.place.doc_rank <= line.place.doc_rank"
        match_condition = _with_prefilter(
            may_be_earlier, "rest", "other_rest", match_condition, max_edits
        )
    probes = entries.where("probing").select(columns)
    index = entries.where("indexed").selectExpr(
        *(f"{name} AS other_{name}" for name in columns)
    )
    return probes.join(
        index, expr(f"bucket = other_bucket AND {match_condition}"), "left_semi"
    ).select("line.place")


def _prune_large_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Reduce the search space in oversized buckets.

    Near duplicates of a bucket's first line stop probing, and the bucket's common prefix and suffix are stripped.
    """
    entries = entries.withColumn("rest", expr("overlay(rest, '', start + 1, width)"))
    bucket_stats = entries.groupBy("bucket").agg(
        expr("min(line) FILTER (WHERE indexed) AS first"),
        expr("struct(min(rest) AS low, max(rest) AS high) AS heads"),
        expr("struct(min(reverse(rest)) AS low, max(reverse(rest)) AS high) AS tails"),
        expr("min(length(rest)) AS shortest"),
    )
    bucket_stats = bucket_stats.withColumn(
        "head", expr(common_prefix_length("heads.low", "heads.high"))
    ).selectExpr(
        "bucket",
        "first",
        "head",
        f"least({common_prefix_length('tails.low', 'tails.high')}, shortest - head) AS tail",
    )
    is_duplicate = expr(
        _with_prefilter(
            "probing",
            "line.text",
            "first.text",
            _is_near_duplicate("line", "first", max_edits),
            max_edits,
        )
    )
    return evaluate_once(
        skew_join(entries, bucket_stats, "bucket"), is_repeat=is_duplicate
    ).selectExpr(
        *("line", "indexed", "is_repeat", "bucket AS scope"),
        "probing AND NOT is_repeat AND line.place > first.place AS probing",
        "substr(rest, head + 1, length(rest) - head - tail) AS rest",
    )


def _is_near_duplicate(line: str, other: str, max_edits: int) -> str:
    """Build a SQL predicate that `other` precedes `line` and is within `max_edits` of it. Cheap checks run first."""
    return f"""if(abs({line}.n_chars - {other}.n_chars) <= {max_edits}
            AND bit_count({line}.sketch ^ {other}.sketch) <= {3 * max_edits} AND {other}.place < {line}.place,
        {within_edit_distance(f"{line}.text", f"{other}.text", max_edits)}, false)"""


def _with_prefilter(
    condition: str, left: str, right: str, verification_sql: str, max_edits: int
) -> str:
    """Wrap `verification_sql` in a Levenshtein prefilter that rejects most pairs from an oversized bucket.

    Lines from the same template differ by a word or two, which their sketches cannot distinguish from an edit.
    """
    return f"if({condition} AND levenshtein({left}, {right}, {max_edits}) >= 0, {verification_sql}, false)"


def _entries(
    lines: DataFrame, max_edits: int, selector_template: str = "{}"
) -> DataFrame:
    """Explode `rest` into one row for each of its `_probe_substrings`, or those the SQL `selector_template` selects."""
    substrings_sql = ", ".join(
        f"struct({bucket} AS bucket, {start} AS start, {width} AS width, indexed AND {slot <= max_edits} AS indexed)"
        for slot, (bucket, start, width) in enumerate(_probe_substrings(max_edits))
    )
    selected_sql = selector_template.format(f"array({substrings_sql})")
    entries = _with_segment_widths(lines, max_edits).selectExpr(
        "line", "rest", "probing", f"inline({selected_sql})"
    )
    return entries.where("bucket IS NOT NULL AND (indexed OR probing)")


def _with_segment_widths(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add the segment width for `rest`, plus the widths for slightly shorter and longer strings where they differ.

    Widths are rounded down to three significant bits, so similar lengths usually share an index. This saves two
    thirds of the probes.
    """

    def build_width_sql(length_delta: int) -> str:
        exact_width = f"int(greatest(n_rest + {length_delta}, 0) DIV {max_edits + 1})"
        return f"({exact_width} & shiftleft(-1, greatest(int(log2({exact_width} + 0.5D)) - 2, 0)))"

    return evaluate_once(
        evaluate_once(lines, n_rest=length("rest")),
        own_width=expr(build_width_sql(0)),
        shorter_width=expr(
            f"nullif({build_width_sql(-max_edits)}, {build_width_sql(0)})"
        ),
        longer_width=expr(
            f"nullif({build_width_sql(max_edits)}, {build_width_sql(0)})"
        ),
    )


def _probe_substrings(max_edits: int) -> list[tuple[str, str, str]]:
    """Build `(bucket, start, width)` SQL expressions for each probe substring of `rest`, listing its segments first.

    Segments are aligned to both ends of the string, leaving the rounding remainder in the middle. At least one
    unchanged segment has no more edits than segments on either side, so its shift is at most its distance, in
    segments, from the nearer end.
    """
    segment_shifts = [
        (segment_index, shift)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for segment_index in range(max_edits + 1)
        if abs(shift) <= min(segment_index, max_edits - segment_index)
    ]
    substrings = []
    for width in ("own_width", "shorter_width", "longer_width"):
        for segment_index, shift in segment_shifts:
            offset = (
                f"{segment_index} * {width}"
                if 2 * segment_index <= max_edits
                else f"n_rest - {max_edits + 1 - segment_index} * {width}"
            )
            start = f"greatest({offset} + {shift}, 0)"
            bucket = f"xxhash64(scope, {segment_index}, {width}, substr(rest, {start} + 1, {width}))"
            substrings.append((f"if({width} IS NULL, NULL, {bucket})", start, width))
    return substrings

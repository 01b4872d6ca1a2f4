"""Tests for the line-level edit-distance join and its candidate verification, using synthetic text."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from crawlframe.llm.edit_distance import within_edit_distance
from crawlframe.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_same_rows, make_df, physical_plan
from tests.llm.brute_force import (
    DOCS_SCHEMA,
    edit_distance,
    apply_random_edits,
    generate_text,
    deduplicate_lines,
)

ALPHABET = "ab é😀"


def test_banded_edit_distance_matches_full_matrix(spark):
    rng, limits = random.Random(0), (0, 1, 2, 5)
    originals = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 3, 8, 9, 24, 70])))
        for _ in range(1500)
    ]
    pairs = [
        (text, "".join(apply_random_edits(text, rng.randrange(8), ALPHABET, rng)))
        for text in originals
    ]
    result_df = make_df(spark, "a string, b string", pairs).selectExpr(
        "*",
        *(
            f"{within_edit_distance('a', 'b', limit)} AS within_{limit}"
            for limit in limits
        ),
    )
    assert_same_rows(
        result_df,
        [(*pair, *map(edit_distance(*pair).__le__, limits)) for pair in pairs],
    )


@pytest.mark.parametrize("max_edits, min_chars", [(2, 30), (1, 10), (3, 1)])
def test_removed_lines_match_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    originals = [generate_text(length, 30)[:length] for length in range(1, 100)]
    lines = [
        "".join(apply_random_edits(line, rng.randrange(max_edits + 2), ALPHABET, rng))
        for line in originals
        for _ in range(5)
    ]
    lines = rng.sample(lines + ["", " \t"] * 20, len(lines) + 40)
    docs = [
        (-start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ] + [(1, None), (2, "")]
    deduped_df = remove_repeated_lines(
        make_df(spark, DOCS_SCHEMA, docs), max_edits, min_chars
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(deduped_df)
    )
    assert_same_rows(deduped_df, deduplicate_lines(docs, max_edits, min_chars))


def test_finds_all_matches_in_oversized_buckets(spark):
    rng = random.Random(0)
    boilerplate = generate_text(0, 8)
    lines = [
        f"Posted by visitor {rng.randrange(10**6)} in the general forum"
        for _ in range(250)
    ]
    lines += [
        "".join(apply_random_edits(boilerplate, rng.randrange(4), "xyz", rng))
        for _ in range(80)
    ]
    docs = list(enumerate(rng.sample(lines, len(lines))))
    expected = deduplicate_lines(docs)
    assert 30 < sum(bool(removed) for *_, removed in expected) < 200
    assert_same_rows(
        remove_repeated_lines(make_df(spark, DOCS_SCHEMA, docs), bucket_limit=25),
        expected,
    )


def test_deduplicates_many_lines_from_one_template(spark):
    rng = random.Random(0)
    expected = []
    ids_by_variant = defaultdict(set)
    request_ids = [f"{rng.randrange(10**10):010d}" for _ in range(10_000)]
    for doc_id, request_id in enumerate(request_ids):
        # Equal-length strings within two edits share a variant formed by deleting two characters from each.
        buckets = [ids_by_variant[variant] for variant in combinations(request_id, 8)]
        expected += [(doc_id,)] * any(
            edit_distance(request_id, other) <= 2 for other in set().union(*buckets)
        )
        for bucket in buckets:
            bucket.add(request_id)
    lines = (
        f"This page was last generated by our server with request id {request_id}"
        for request_id in request_ids
    )
    deduped_df = remove_repeated_lines(make_df(spark, DOCS_SCHEMA, enumerate(lines)))
    assert len(expected) > 10
    assert_same_rows(deduped_df.where("text = ''").select("doc_id"), expected)


def test_handles_long_texts_null_ids_and_duplicate_rows(spark):
    long_line = generate_text(0, 40_000)
    many_lines = "\n".join(f"line {n % 20_000}" for n in range(40_000))
    rows = [
        (1, long_line),
        (2, f"x{long_line}x"),
        (3, f"{long_line}yyy"),
        (4, many_lines),
    ]
    rows += [(None, "twice\nonly here"), (7, "twice\ntwice"), (7, "twice\ntwice")]
    deduped_df = remove_repeated_lines(make_df(spark, DOCS_SCHEMA, rows)).select(
        "doc_id", "text"
    )
    expected = [rows[0], (2, ""), rows[2], (4, many_lines[: len(many_lines) // 2])]
    assert_same_rows(
        deduped_df, [*expected, (None, "only here"), (7, "twice"), (7, "twice")]
    )

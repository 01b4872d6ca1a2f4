"""Tests for grammar queries and periodic run detection against brute force on synthetic texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from crawlframe.llm.periodic_runs import describe_runs, find_runs
from crawlframe.llm.queries import build_periodic_run_report
from crawlframe.llm.recompression import Grammar
from tests.helpers import assert_same_rows, make_df, physical_plan
from tests.llm import brute_force
from tests.llm.brute_force import DOCS_SCHEMA, generate_text


def generate_repetitive_words(rng: random.Random, n_steps: int) -> list[str]:
    """Generate words from a small vocabulary, repeating earlier spans several times."""
    words = []
    for _ in range(n_steps):
        pattern = (
            words[-rng.randint(1, 20) :]
            if words and rng.random() < 0.5
            else rng.choices("abc", k=rng.randint(1, 4))
        )
        words += (pattern * 6)[: rng.randint(1, 6 * len(pattern))]
    return words


def generate_fibonacci_words(length: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def detect_and_collapse_runs(
    texts: list[list[str]], min_words: int = 12
) -> list[tuple]:
    rows = describe_runs(
        pa.array(map(" ".join, texts), pa.string()), min_words
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


@pytest.mark.parametrize("seed", range(5))
def test_longest_common_extensions_match_brute_force(seed):
    text = f"<{''.join(generate_repetitive_words(random.Random(seed), 25))[:150]}>"
    grammar = Grammar.of(np.array(list(text.encode())))
    left, right = np.add(np.triu_indices(len(text) - 2, 1), 1)
    prefix_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(left, right)
    ]
    suffix_lengths = [
        len(os.path.commonprefix([text[:a][::-1], text[:b][::-1]]))
        for a, b in zip(left, right)
    ]
    assert (
        grammar.agree_from(left, right).tolist(),
        grammar.agree_before(left, right).tolist(),
    ) == (prefix_lengths, suffix_lengths)


def test_grammar_size_and_query_steps_are_bounded_for_repetitive_text(monkeypatch):
    grammar = Grammar.of(
        np.array(list(f"<{''.join(generate_fibonacci_words(200_000))}>".encode()))
    )
    calls = []
    original_common_span = Grammar._common_span
    monkeypatch.setattr(
        Grammar,
        "_common_span",
        lambda *args: calls.append(1) or original_common_span(*args),
    )
    assert grammar.agree_from(np.array([1]), np.array([1 + 75_025])).tolist() == [
        121_391
    ]
    assert (grammar.lengths > 1).sum() < 500 and len(calls) < 60


@pytest.mark.parametrize("min_words", [1, 5, 12])
def test_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    texts = [generate_repetitive_words(rng, rng.randrange(12)) for _ in range(400)] + [
        generate_fibonacci_words(700),
        ["a"] * 11,
        ["a"] * 12,
    ] * 2
    expected_runs = [brute_force.periodic_runs(words, min_words) for words in texts]
    assert detect_and_collapse_runs(texts, min_words) == [
        (runs, brute_force.collapse_runs(words, runs))
        for words, runs in zip(texts, expected_runs)
    ]


def test_detects_runs_of_any_period_in_long_texts():
    pattern = generate_text(0, 150_000).split()
    assert detect_and_collapse_runs(
        [
            ["start", *pattern, *pattern, "end"],
            ["x"] * 100_000,
            [*pattern, *pattern[:-1]],
        ]
    ) == [
        ([(1, 300_000, 150_000)], " ".join(["start", *pattern, "end"])),
        ([(0, 100_000, 1)], "x"),
        ([], " ".join([*pattern, *pattern[:-1]])),
    ]


def test_handles_edge_case_rows_and_ties_without_shuffle(spark):
    tied_runs_text = "a b " * 7 + "c " * 14
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, tied_runs_text),
        (4, "é\xa0 É\t" * 6),
        (4, "é\xa0 É\t" * 6),
        (5, "no " * 11),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    assert_same_rows(
        build_periodic_run_report(docs_df),
        [
            (doc_id, *brute_force.periodic_run_report(brute_force.split_words(text)))
            for doc_id, text in rows
        ],
    )
    counts_df = (
        find_runs(docs_df)
        .where("n_dropped > 0")
        .select("doc_id", "n_words", "n_dropped", "collapsed")
    )
    assert_same_rows(
        counts_df, [(None, 28, 25, "a b c"), *[(4, 12, 10, "é\xa0 É")] * 2]
    )
    assert "Exchange" not in physical_plan(counts_df)

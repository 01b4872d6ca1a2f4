"""Tests for document quality metrics and host-level filtering on synthetic texts."""

import random

import pyarrow as pa
import pytest

from crawlframe.llm import quality
from crawlframe.llm.quality import (
    METRIC_COLUMNS,
    BetaPrior,
    apply_quality_rules,
    compute_metrics,
)
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.brute_force import DOCS_SCHEMA, compute_quality_metrics, generate_text

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é",
        "😀",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
        "\t",
        "\xa0",
        "\x1c",
        "\0",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a b c a b c",
        "a a a a",
        "a b c",
        "x\nx\n\n\nx \nx",
        generate_text(0, 150_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    metrics_df = compute_metrics(make_df(spark, DOCS_SCHEMA, enumerate(texts))).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize("at_once", [1, 7, 500])
def test_metrics_are_independent_of_window_batch_size(monkeypatch, at_once):
    rng = random.Random(at_once)
    texts = [
        None,
        "a b",
        "a " * 40,
        *(
            " ".join(rng.choices("abcdefgh", k=n_words))
            for n_words in (3, 30, 300, 900)
        ),
    ]
    monkeypatch.setattr(quality, "_WINDOWS_AT_ONCE", at_once)
    metrics = quality._compute_batch_metrics(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in metrics] == [
        tuple(compute_quality_metrics(text)) for text in texts
    ]


def test_base_rule_thresholds_are_inclusive(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 30), generate_text(2, 29)),
        None,
        "",
    ]
    result_df = apply_quality_rules(
        make_df(
            spark,
            DOCS_WITH_SOURCE_SCHEMA,
            [(doc_id, text, None) for doc_id, text in enumerate(texts)],
        ),
        texts=False,
    )
    assert collect_rows(
        result_df.orderBy("doc_id").select("base_failed", "kept", "host_failure_rate")
    ) == [
        (failed, not failed, None) for failed in (True, False, False, True, True, True)
    ]


def test_rejects_low_quality_host_only_with_enough_documents(spark):
    low_quality_text = " | ".join(generate_text(0, 60).split())
    host_counts = {f"good{n}.test": (20, 1 + n % 3) for n in range(60)} | {
        "spam.test": (200, 160),
        "tiny.test": (2, 2),
    }
    rows = [
        (n, low_quality_text if n < n_failing else generate_text(n, 60), host)
        for host, (n_docs, n_failing) in host_counts.items()
        for n in range(n_docs)
    ]
    rows += [
        (None, generate_text(0, 60), "HTTPS://user@www.Spam.test:8080/page"),
        *[(7, low_quality_text, "")] * 50,
    ]
    result_df = apply_quality_rules(make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows))
    assert_same_rows(
        result_df.select("source", "kept"),
        [(host, "spam" not in host.lower()) for *_, host in rows],
    )


def test_prior_recovers_beta_distribution_parameters():
    rng, n_trials = random.Random(0), 25
    rates = [
        rng.binomialvariate(n_trials, rng.betavariate(3, 9)) / n_trials
        for _ in range(20_000)
    ]
    mean = sum(rates) / len(rates)
    prior = BetaPrior.from_moments(
        mean, sum((rate - mean) ** 2 for rate in rates) / len(rates), 1 / n_trials
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.05)


@pytest.mark.parametrize(
    "moments", [(None, None, None), (0.3, None, 0.1), (0.0, 0.0, 0.1), (0.5, 0.25, 1.0)]
)
def test_uninformative_rates_fall_back_to_weak_prior(moments):
    assert BetaPrior.from_moments(*moments).strength == BetaPrior.WEAKEST

"""Tests for language identification, using synthetic languages."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crawlframe.llm.language import LanguageFilters, identify_languages, train_filters
from tests.helpers import assert_same_rows, make_df, collect_rows

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = [
    *["abcdefghijklmnopqrstuvwxyz"] * 9,
    "абвгдежзиклмнопрст",
    "山川日月木水火土金人",
]


def sample(language: int, n_words: int, seed: int) -> tuple[str, str]:
    syllable_rng = random.Random(language)
    rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices(ALPHABETS[language], k=2)) for _ in range(25)
    ]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
        ),
        f"l{language:02d}",
    )


def test_classifies_held_out_texts_with_more_than_eight_languages(spark):
    languages = range(len(ALPHABETS))
    train_rows = [
        sample(language, 300, seed)
        for language in languages
        for seed in range(3 if language else 60)
    ]
    filters = train_filters(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*train_rows, (None, "xx"), ("no label", None), ("123", "yy")],
        )
    )
    held_out = [
        sample(language, 12, 100 + seed) for language in languages for seed in range(20)
    ]
    held_out += [
        (held_out[30][0].upper(), "l01"),
        (f"{sample(2, 50, 0)[0]} {sample(3, 150_000, 0)[0]}", "l03"),
    ]
    held_out += [(None, "und"), ("", "und"), ("12 + ½ ́", "und"), ("ω", "l00")]
    predictions = collect_rows(
        identify_languages(make_df(spark, LABELLED_SCHEMA, held_out), filters).drop(
            "text"
        )
    )
    assert all(
        lang == lang_pred and 0 <= score <= (lang_pred != "und")
        for lang, lang_pred, score in predictions
    )


def count_ngrams(text: str) -> Counter[str]:
    words = [f" {word} " for word in text.lower().split()]
    return Counter(
        word[i : i + n]
        for word in words
        for n in (2, 3, 4)
        for i in range(len(word) - n + 1)
    )


@pytest.mark.parametrize("min_contrast", [0, 0.2])
def test_scores_match_exact_ngram_sets(spark, min_contrast):
    train_rows = [sample(language, 2000, 0) for language in (0, 1, 2, 9)]
    counts_by_lang = {lang: count_ngrams(text) for text, lang in train_rows}
    freqs_by_lang = {
        lang: {ngram: n / counts.total() for ngram, n in counts.items()}
        for lang, counts in counts_by_lang.items()
    }
    profiles = {
        lang: {
            ngram
            for ngram in freqs
            if freqs[ngram]
            >= min_contrast
            * max(other.get(ngram, 0) for other in freqs_by_lang.values())
        }
        for lang, freqs in freqs_by_lang.items()
    }
    texts = [f"{sample(n % 3, 9, n)[0]} {sample(n % 10, 4, n)[0]}" for n in range(60)]
    expected = []
    for text in [*texts, f"{sample(5, 100_000, 1)[0]} {sample(1, 200_000, 1)[0]}"]:
        counts = count_ngrams(text)
        score, lang = max(
            (sum(counts[ngram] for ngram in profile) / counts.total(), lang)
            for lang, profile in profiles.items()
        )
        expected.append((text, lang, pytest.approx(score, abs=1e-5)))
    filters = train_filters(
        make_df(spark, LABELLED_SCHEMA, train_rows), min_contrast=min_contrast
    )
    assert (
        collect_rows(
            identify_languages(
                make_df(spark, "text string", [row[:1] for row in expected]), filters
            )
        )
        == expected
    )


def test_peak_memory_is_bounded_for_long_text():
    filters = LanguageFilters(("any",), np.zeros((1, 1024), np.uint8), np.zeros(1))
    text = f"{sample(0, 1000, 1)[0]} " * 4000
    tracemalloc.start()
    filters.predict(pa.array([text]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 8 * len(text)


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    rng = random.Random(0)
    diverse_text = " ".join("".join(rng.choices(ALPHABETS[9], k=5)) for _ in range(500))
    filters = train_filters(
        make_df(spark, LABELLED_SCHEMA, [(diverse_text, "rich"), sample(1, 12, 0)]),
        cell_bits=12,
    )
    assert filters.false_positive_rates[0] > 0.6
    predictions_df = identify_languages(
        make_df(spark, LABELLED_SCHEMA, [sample(1, 300, seed) for seed in range(1, 9)]),
        filters,
    )
    assert_same_rows(
        predictions_df.selectExpr("lang_pred", "score < 0.6"), [("l01", True)] * 8
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_df(spark, LABELLED_SCHEMA, [("some words", None)])
    assert collect_rows(
        identify_languages(docs_df, train_filters(docs_df)).select("lang_pred", "score")
    ) == [("und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        train_filters(
            make_df(
                spark,
                LABELLED_SCHEMA,
                [("word", str(lang_id)) for lang_id in range(600)],
            )
        )

"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A logistic model trained on labelled pages predicts the probability `p` that each token is part of the main text. A word
scores `-log(1 - p)`, always positive, and a tag scores `log(p)`, always negative. A linear scan finds the span with the
highest total score. A second model then removes boilerplate embedded in that span, such as an advert between two
paragraphs. Elements, class names and landmarks affect the result only through their learned weights.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from crawlframe.llm.batches import (
    map_slices,
    sanitize_utf8,
    broadcast_function,
    slice_batches,
    to_struct_array,
)
from crawlframe.llm.frames import with_struct_fields
from crawlframe.llm.page_cues import LANDMARKS, PageOutline
from crawlframe.llm.page_layouts import generate_synthetic_page
from crawlframe.llm.page_tokens import Page, Token
from crawlframe.operators.skew import get_target_parallelism
from crawlframe.sources.scratch import materialize_with_metrics

# Size of the feature hashing table, independent of the input.
_N_WEIGHTS = 1 << 20

# Adjacent words are highly correlated, so a word's probability is capped. Its odds are raised to a power; otherwise
# the many words of a long, low-probability line would add up to a net gain.
_WORD_CHANCES, _WORD_POWER = (1e-9, 0.85), 4
_TAG_PROBABILITY_BOUNDS = (0.001, 0.97)
# A page has no main text unless at least one line in its highest-scoring span reaches this log-odds threshold.
_MIN_LOG_ODDS = -4.0

_N_STEPS, _STEP_SIZE, _PENALTY = 120, 0.4, 0.02
_PLAIN_PAGE = "<article><h1>Headline</h1>" + "".join(
    f"<p>{'word ' * n_words}</p>" for n_words in (40, 8, 90, 20, 3, 60)
)
_LANDMARK_TAG = rf"(?i)(</?)(?:{'|'.join(LANDMARKS)})(?=[\s/>])"
_LANDMARK_ROLE = rf"""(?i)\srole\s*=\s*(["']?)(?:{'|'.join(LANDMARKS)})\1"""


@dataclass(frozen=True)
class TokenWeights:
    """Weights for three models, indexed by the hash of the model name and feature. All are zero before training.

    `word` and `tag` predict whether a token is in the main text; `line` predicts whether to keep a line in that span.
    """

    table: np.ndarray = field(default_factory=partial(np.zeros, _N_WEIGHTS, np.float32))

    def main_texts(self, pages: pa.Array) -> pa.StructArray:
        """Extract the main `text` of each page from its highest-scoring span."""
        scorer = Scorer(self)
        return to_struct_array(
            text=pa.array(
                [scorer.main_text(html or "") for html in pages.to_pylist()], pages.type
            )
        )


class Scorer:
    """Scores tokens with the given weights, caching the weight sum of each feature set."""

    def __init__(self, weights: TokenWeights):
        self._sum = cache(
            lambda model, cues: math.fsum(
                map(weights.table.item, _hash_features(model, cues))
            )
        )

    def score(self, token: Token, outline: PageOutline) -> float:
        """Return the score of a tag, or the total score of the words in a line."""
        (low, high), power = (
            (_TAG_PROBABILITY_BOUNDS, 1) if token.tag else (_WORD_CHANCES, _WORD_POWER)
        )
        probability = min(
            max((1 + math.tanh(power * self._log_odds(token, outline) / 2)) / 2, low),
            high,
        )
        return (
            math.log(probability)
            if token.tag
            else -math.log(1 - probability) * token.n_words
        )

    def main_text(self, html: str) -> str:
        outline = PageOutline(page := Page.parse(html))
        best_span = best_stretch(self.score(token, outline) for token in page.tokens)
        lines = [
            token
            for token in page.tokens[best_span.start : best_span.stop]
            if not token.tag
        ]
        if not any(self._log_odds(line, outline) >= _MIN_LOG_ODDS for line in lines):
            return ""
        threshold = -self._sum("line", ("any",))
        return "\n".join(
            line.text
            for line in lines
            if self._sum("line", outline.names(line)) >= threshold
        )

    def _log_odds(self, token: Token, outline: PageOutline) -> float:
        model, (context_features, token_features) = (
            "tag" if token.tag else "word"
        ), outline.cues(token)
        return self._sum(model, context_features) + self._sum(model, token_features)


def train_weights(
    labelled_pages: DataFrame, max_examples: int = 200_000
) -> TokenWeights:
    """Train the models on rows of `html` and `main_text` (one block per line), skipping null labels.

    Tokens with the same features and label count once per page, so long pages do not dominate. The models are fitted
    to a sample of at most `max_examples` distinct labelled tokens, selected by smallest hash.
    """
    examples = (
        labelled_pages.dropna(subset=["html", "main_text"])
        .select(sanitize_utf8("html"), sanitize_utf8("main_text"))
        .mapInArrow(_count_examples, "features array<bigint>, label boolean, n bigint")
        .groupBy("features", "label")
        .agg(F.sum("n").alias("n"))
    )
    return _fit_logistic_regression(
        examples.orderBy(xxhash64("features", "label")).limit(max_examples).toArrow()
    )


def train_on_landmarks(
    pages: DataFrame, max_pages: int = 2000, n_layouts: int = 3000
) -> TokenWeights:
    """Train the models using `<article>` and `<main>` landmarks as weak labels.

    Sampling is deterministic: it takes the `max_pages` distinct landmark pages with the smallest hashes. Their
    landmarks are masked to prevent label leakage. Their articles are also embedded in about `n_layouts` random
    layouts, where landmarks are one noisy feature among many. If no page has a landmark, a plain default page is used.
    """
    landmark_pages = pages.where(col("html").rlike(_LANDMARK_TAG)).selectExpr(
        "xxhash64(html) AS hash", "html"
    )
    sampled_hashes = (
        landmark_pages.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    sampled_hashes, metrics = materialize_with_metrics(
        sampled_hashes, n_pages="count(*)"
    )
    sample = (
        landmark_pages.join(broadcast(sampled_hashes), "hash")
        .select("hash", sanitize_utf8("html"))
        .distinct()
    )
    if not metrics["n_pages"]:
        sample = pages.sparkSession.range(1).select(
            col("id").alias("hash"), lit(_PLAIN_PAGE).alias("html")
        )
    label_pages = partial(
        _generate_labelled_pages, math.ceil(n_layouts / max(metrics["n_pages"], 1))
    )
    repartitioned_sample = sample.repartition(
        min(get_target_parallelism(pages.sparkSession), 16)
    )
    return train_weights(
        repartitioned_sample.mapInArrow(label_pages, "html string, main_text string")
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main text of `html` into a `text` column, with one block per line.

    Character references are decoded and whitespace is collapsed. Null or empty pages, and pages without article-like
    content, produce empty text. Pages are scanned in full regardless of length, and ties resolve to the first span.
    Rows are processed independently, so other columns may contain nulls or duplicates. Empty input returns no rows,
    and an existing `text` column is overwritten.
    """
    extract = broadcast_function(pages.sparkSession, weights.main_texts)
    return with_struct_fields(
        pages, map_slices(extract, sanitize_utf8("html"), "text string")
    )


def best_stretch(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for position, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = position, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = range(start, position + 1)
            best_sum = current_sum
    return best_span


def _hash_features(model: str, cues: Iterable[str]) -> tuple[int, ...]:
    return tuple(
        sorted(crc32(f"{model} {feature}".encode()) % _N_WEIGHTS for feature in cues)
    )


def _generate_labelled_pages(
    n_layouts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
    ):
        outline = PageOutline(page := Page.parse(row["html"]))
        candidates = [
            element for element in map(outline.best_landmark, LANDMARKS) if element
        ]
        # An article without a headline may be a teaser, so use the larger landmark if neither has a headline.
        with_headline = [
            element for element in candidates if element in outline.headline_depths
        ]
        content_elements = set(
            with_headline[:1] or sorted(candidates, key=outline.n_words.get)[-1:]
        )
        for element in page.boxes:
            if element.parent in content_elements:
                content_elements.add(element)
        if lines := [
            token.text
            for token in page.tokens
            if token.text and token.box in content_elements
        ]:
            masked_html = re.sub(
                _LANDMARK_ROLE, "", re.sub(_LANDMARK_TAG, r"\1div", row["html"])
            )
            labelled_pages = [
                (masked_html, "\n".join(lines)),
                *(
                    generate_synthetic_page(lines, row["hash"] + seed)
                    for seed in range(n_layouts)
                ),
            ]
            yield pa.record_batch(
                list(map(list, zip(*labelled_pages))), ["html", "main_text"]
            )


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        counts, cached_hash = Counter(), cache(_hash_features)
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            counts.update(set(_generate_examples(Page.parse(html), main_text)))
        if counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "features": cached_hash(model, context_features)
                        + cached_hash(model, token_features),
                        "label": label,
                        "n": n,
                    }
                    for (
                        model,
                        context_features,
                        token_features,
                        label,
                    ), n in counts.items()
                ]
            )


def _generate_examples(
    page: Page, main_text: str
) -> Iterator[tuple[str, frozenset[str], tuple[str, ...], bool]]:
    """Yield labelled training examples for a page's tokens.

    A line is positive if it appears in `main_text`. A tag is positive if it lies between such lines or encloses one.
    """
    outline = PageOutline(page)
    main_lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    match_positions = [
        position
        for position, token in enumerate(page.tokens)
        if token.text in main_lines
    ]
    span = range(min(match_positions, default=0), max(match_positions, default=-1) + 1)
    ancestors = {page.tokens[position].box for position in match_positions}
    for element in reversed(page.boxes):
        if element in ancestors:
            ancestors.add(element.parent)
    for position, token in enumerate(page.tokens):
        if token.tag:
            yield "tag", *outline.cues(
                token
            ), position in span or token.box in ancestors
        else:
            yield "word", *outline.cues(token), token.text in main_lines
            if position in span:
                yield "line", outline.names(token), ("any",), token.text in main_lines


def _fit_logistic_regression(examples: pa.Table) -> TokenWeights:
    """Fit an L2-regularized logistic regression with the Adam optimizer (Kingma and Ba, 2015)."""
    weights = TokenWeights()
    features = examples["features"].combine_chunks()
    feature_ids, column_indices = np.unique(
        features.flatten().to_numpy(), return_inverse=True
    )
    row_indices = pc.list_parent_indices(features).to_numpy()
    labels = examples["label"].to_numpy()
    counts = examples["n"].to_numpy()
    coefficients, first_moment, second_moment = np.zeros((3, len(feature_ids)))
    for step in range(1, _N_STEPS + 1):
        probabilities = (
            1
            + np.tanh(
                np.bincount(row_indices, coefficients[column_indices], len(labels)) / 2
            )
        ) / 2
        gradient = (
            np.bincount(
                column_indices,
                (counts * (probabilities - labels))[row_indices],
                len(feature_ids),
            )
            + _PENALTY * coefficients
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        coefficients -= (
            _STEP_SIZE
            * (1 - step / _N_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    weights.table[feature_ids] = coefficients
    return weights

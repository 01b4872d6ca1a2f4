"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are interleaved
with one bit per language in each cell, so ANDing an n-gram's cells gives a bitmask of the languages that contain
it. The predicted language is the one with the highest hit rate after correcting for false positives.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crawlframe.llm.batches import (
    HASH_MULTIPLIERS,
    map_slices,
    sanitize_utf8,
    broadcast_function,
    iter_slices,
    to_struct_array,
)
from crawlframe.llm.frames import with_struct_fields
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_CHARS_PER_BATCH = 600_000
_MAX_FILTER_BYTES = 64 << 20
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained language identification model. Its size grows with the number of languages, not the training data."""

    #: Sorted by training n-gram count, descending.
    languages: tuple[str, ...]
    #: One row of cells for every eight languages.
    planes: np.ndarray
    #: False positive rate of each language's Bloom filter.
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `(lang_pred, score)` for each text."""
        n_texts = len(texts)
        cell_bits = self.planes.shape[1].bit_length() - 1
        hits = np.zeros((n_texts, len(self.planes), 8))
        n_ngrams = np.zeros(n_texts)
        strings = texts.fill_null("").to_pylist()
        for ngrams, counts in _iter_ngram_hashes(strings):
            n_ngrams += counts
            cells, row_offsets = _cells(ngrams, cell_bits), np.repeat(
                256 * np.arange(n_texts), counts
            )
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in cells])
                hits[:, plane_idx] += (
                    np.bincount(row_offsets + masks, minlength=256 * n_texts).reshape(
                        -1, 256
                    )
                    @ _BYTE_TO_BITS
                )
        hit_rates = (
            hits.reshape(n_texts, -1)[:, : len(self.languages)]
            / np.maximum(n_ngrams, 1)[:, None]
        )
        corrected_rates = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        scores = np.column_stack([corrected_rates.clip(0, 1), np.zeros(n_texts)])
        best_idx = np.where(
            [any(map(str.isalpha, text)) for text in strings],
            scores.argmax(axis=1),
            len(self.languages),
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(best_idx), score=scores[np.arange(n_texts), best_idx]
        )


def train_filters(
    labelled_docs: DataFrame,
    min_share: float = 1e-5,
    min_contrast: float = 0.2,
    cell_bits: int = 20,
) -> LanguageFilters:
    """Train one Bloom filter per language from rows with non-null `text` and `lang`.

    An n-gram is characteristic of a language if its relative frequency is at least `min_share` and at least
    `min_contrast` times its relative frequency in any other language. The first threshold bounds the number of
    n-grams; the second excludes noise from quotations and menus. Each filter has `2 ** cell_bits` bits.
    """
    examples = (
        labelled_docs.selectExpr("string(lang) AS lang", "text")
        .dropna()
        .withColumn("text", sanitize_utf8("text"))
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )
    totals, metrics = materialize_with_metrics(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), n="count(*)"
    )
    if metrics["n"] << cell_bits > 8 * _MAX_FILTER_BYTES:
        raise ValueError(
            "the filters would be too large to broadcast: use fewer languages or cell_bits"
        )
    selected_ngrams = (
        skew_join(counts, totals, "lang")
        .withColumn("share", expr("n / total"))
        .where(col("share") >= min_share)
        .withColumn("contrast", expr("share / max(share) OVER (PARTITION BY ngram)"))
        .where(col("contrast") >= min_contrast)
    )
    filters_df = selected_ngrams.groupBy("lang").applyInArrow(
        lambda ngrams: _build_filter(ngrams, cell_bits),
        "lang string, total bigint, bits binary",
    )
    filters = sorted(filters_df.collect(), key=lambda row: (-row.total, row.lang))
    planes = np.zeros((-(-len(filters) // 8), 1 << cell_bits), np.uint8)
    false_positive_rates = []
    for lang_idx, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        planes[lang_idx // 8] |= bits << (7 - lang_idx % 8)
        false_positive_rates.append(bits.mean() ** len(HASH_MULTIPLIERS))
    return LanguageFilters(
        tuple(row.lang for row in filters), planes, np.array(false_positive_rates)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the estimated fraction of the text's n-grams characteristic of that language.

    Only `text` is read, in chunks and without truncation. The result is `und` with score 0 if the text is null or
    has no letters, or if the model has no languages. Ties go to the language with more training data. Duplicate rows
    are kept, empty input returns no rows, and existing columns with the same names are overwritten.
    """
    predict = broadcast_function(docs.sparkSession, filters.predict)
    return with_struct_fields(
        docs,
        map_slices(predict, sanitize_utf8("text"), "lang_pred string, score double"),
    )


def _iter_ngram_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and per-text counts for each chunk and each length from 2 to `_MAX_NGRAM_LENGTH`.

    N-grams do not cross word boundaries. A word is a lowercased run of Unicode letters and marks, padded with a
    space on each side.
    """
    lowercased = [text.lower() for text in texts]
    joined = f" {' '.join(lowercased)}{' ' * _MAX_NGRAM_LENGTH}"
    bounds = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    for chunk_start in range(0, bounds[-1], _CHARS_PER_BATCH):
        chunk = joined[
            chunk_start : chunk_start + _CHARS_PER_BATCH + _MAX_NGRAM_LENGTH - 1
        ]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        code_lookup = np.zeros(code_points.max() + 1, np.uint64)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            code_lookup[code_point] = (
                code_point if unicodedata.category(chr(code_point))[0] in "LM" else 0
            )
        codes = code_lookup.take(code_points)
        in_word, hashes = codes != 0, codes + 1
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            hashes = hashes[:-1] * HASH_MULTIPLIERS[0] + codes[length - 1 :]
            interior_masks = [
                in_word[offset : offset + len(hashes)]
                for offset in range(1, length - 1)
            ]
            is_ngram = (
                np.logical_and.reduce(interior_masks)
                if interior_masks
                else in_word[:-1] | in_word[1:]
            )
            starts = np.flatnonzero(is_ngram[:_CHARS_PER_BATCH])
            yield hashes.take(starts), np.diff(
                np.searchsorted(starts, bounds - chunk_start)
            )


def _cells(ngrams: np.ndarray, cell_bits: int) -> list[np.ndarray]:
    mixed = ngrams ^ (ngrams >> 29)
    return [
        ((mixed * multiplier) >> (64 - cell_bits)).view(np.int64)
        for multiplier in HASH_MULTIPLIERS
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                for ngrams, _ in _iter_ngram_hashes(texts[row_slice].to_pylist()):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(unique_ngrams)),
                            "ngram": unique_ngrams,
                            "n": counts,
                        }
                    )


def _build_filter(ngrams: pa.Table, cell_bits: int) -> pa.Table:
    bits = np.zeros(1 << cell_bits, bool)
    bits[
        np.concatenate(_cells(ngrams["ngram"].to_numpy().view(np.uint64), cell_bits))
    ] = True
    return ngrams.select(["lang", "total"])[:1].append_column(
        "bits", pa.array([np.packbits(bits).tobytes()])
    )

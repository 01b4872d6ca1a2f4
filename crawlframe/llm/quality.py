"""Document-level and host-level quality rules.

Two base rules reject documents that are too short or too repetitive. The other rules produce false positives on
code, tables and verse, so they only contribute to the host's failure rate. A host and all its documents are rejected
when most of them fail at least one rule. Failure rates are first shrunk towards a beta prior fitted across all
hosts, so that a small site is not rejected because of two bad pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from crawlframe.functions.sql import let
from crawlframe.llm.batches import (
    TokenizedTexts,
    map_slices,
    to_struct_array,
    to_utf8_bytes,
)
from crawlframe.llm.frames import join_on_expressions, with_struct_fields
from crawlframe.sources.scratch import materialize, materialize_with_metrics

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_WINDOWS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Percentages are relative to a document's words or non-blank lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    min_mean_word_length: int = 3
    max_mean_word_length: int = 10
    max_host_failure_rate: float = 0.5

    @property
    def base_failed(self) -> str:
        """SQL predicate over `METRIC_COLUMNS` for the rules that reject a document."""
        return f"(n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words)"

    def base_failed_by(self, text: str) -> str:
        """Return `base_failed` as SQL over raw text, to recheck a few rewritten documents without a Python UDF."""
        last_offset = _REPEAT_WINDOW - 1
        window = f"struct(xxhash64(slice(_words, _at + 1, {_REPEAT_WINDOW})) AS key, _at AS at)"
        windows = f"sort_array(transform(slice(_words, 1, greatest(n_words - {last_offset}, 0)), (_word, _at) -> {window}))"
        repeated = "filter(_windows, (_it, _no) -> _it.key IN (get(_windows, _no - 1).key, get(_windows, _no + 1).key))"
        n_repeat_words = f"size(array_distinct(flatten(transform({repeated}, _it -> sequence(_it.at, _it.at + {last_offset})))))"
        predicate = let(
            "n_repeat_words", let("_windows", windows, n_repeat_words), self.base_failed
        )
        words = rf"regexp_extract_all(coalesce({text}, ''), '[^\\x20\\x09-\\x0D]+', 0)"
        return let("_words", words, let("n_words", "size(_words)", predicate))

    @property
    def any_failed(self) -> str:
        """SQL predicate over `METRIC_COLUMNS` for all rules that contribute to a host's failure rate."""
        return f"""({self.base_failed}
            OR 100 * n_symbols > {self.max_symbol_percent} * n_words
            OR 100 * n_dup_lines > {self.max_dup_line_percent} * n_lines
            OR word_chars < {self.min_mean_word_length} * n_words
            OR word_chars > {self.max_mean_word_length} * n_words)"""


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate, equivalent to observing `strength` documents failing at rate `mean`."""

    mean: float
    strength: float

    WEAKEST = 2.0
    STRONGEST = 1000.0

    @classmethod
    def from_moments(
        cls, mean: float | None, variance: float | None, mean_inverse_size: float | None
    ) -> BetaPrior:
        """Fit the prior to raw host failure rates by the method of moments, correcting for sampling variance.

        Fall back to a weak prior if dispersion cannot be estimated, such as with one host or one document per host.
        """
        if variance is None or mean in (0, 1) or mean_inverse_size == 1:
            return cls(mean or 0.0, cls.WEAKEST)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else cls.STRONGEST
        return cls(mean, min(max(strength, cls.WEAKEST), cls.STRONGEST))


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
    texts: bool = True,
) -> DataFrame:
    """Add `METRIC_COLUMNS`, `base_failed`, `host_failure_rate`, `host_rejected` and `kept` to every row.

    `host` names a column of host names or URLs. Rows with a null or empty host get a null failure rate, and only the
    base rules apply to them. Null or empty texts have no words and fail the base rules. Texts of any length are
    measured in full. Duplicate rows count separately, and values exactly at a threshold pass. Empty input returns no
    rows, and the added columns overwrite existing columns of the same name.

    Texts are never written to a scratch table, so metrics are computed once for the hosts and again for the result.
    With `texts=False`, the result omits `text` and only one pass is needed.
    """
    metrics_df = (
        compute_metrics(docs)
        if texts
        else materialize(compute_metrics(docs).drop("text"))
    )
    host_results = evaluate_hosts(metrics_df, host, rules).select(
        "domain", "host_failure_rate", "host_rejected"
    )
    host_rejected = "coalesce(host_rejected, false)"
    return join_on_expressions(
        metrics_df, host_results, domain=_normalize_domain(host)
    ).withColumns(
        {
            "host_rejected": expr(host_rejected),
            "base_failed": expr(rules.base_failed),
            "kept": expr(f"NOT ({rules.base_failed} OR {host_rejected})"),
        }
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS` for each text.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_lines` non-blank lines,
    `n_dup_lines` non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered by trigrams
    that occur more than once in the text.
    """
    return with_struct_fields(
        docs,
        map_slices(
            _compute_batch_metrics,
            "text",
            ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
        ),
    )


def evaluate_hosts(
    metrics_df: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Aggregate `compute_metrics` output into `(domain, n_documents, n_failed, host_failure_rate, host_rejected)`.

    Hosts are weighted equally when fitting the prior, so a host with a large share of the corpus cannot dominate it.
    """
    counts = (
        metrics_df.selectExpr(
            f"{_normalize_domain(host)} AS domain", f"{rules.any_failed} AS failed"
        )
        .where("domain != ''")
        .groupBy("domain")
        .agg(count("*").alias("n_documents"), count_if("failed").alias("n_failed"))
    )
    raw_rate = "n_failed / n_documents"
    counts, moments = materialize_with_metrics(
        counts,
        mean=f"avg({raw_rate})",
        variance=f"var_samp({raw_rate})",
        mean_inverse_size="avg(1 / n_documents)",
    )
    prior = BetaPrior.from_moments(**moments)
    smoothed_rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_documents") + prior.strength
    )
    return counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def _normalize_domain(host: str) -> str:
    """Return SQL that lowercases a host name or URL and strips the scheme, user info, `www.`, port and path."""
    return f"regexp_extract(lower({host}), '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[.])?([^/?#:]*)', 1)"


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    encoded = to_utf8_bytes(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[words.bounds])

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded]
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=sum_per_text(_repeated_window_mask(words)),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
    )


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words in repeated windows by refining groups of windows one word at a time and dropping singletons."""
    mask = np.zeros(len(words.codes), bool)
    for starts in _partition_windows(words):
        group_ids = words.owners[starts]
        for offset in range(_REPEAT_WINDOW):
            group_keys = (
                group_ids.astype(np.int64) * len(words.vocabulary)
                + words.codes[starts + offset]
            )
            group_ids = pa.array(group_keys).dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        for offset in range(_REPEAT_WINDOW):
            mask[starts + offset] = True
    return mask


def _partition_windows(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Partition window start offsets, keeping equal windows together, to bound hash table size for long texts."""
    is_window = words.within_text(_REPEAT_WINDOW)
    n_partitions = len(is_window) // _WINDOWS_AT_ONCE + 1
    codes = words.codes.view(np.uint32)
    partition_ids = (
        sum(codes[offset : offset + len(is_window)] for offset in range(_REPEAT_WINDOW))
        % n_partitions
    )
    return (
        np.flatnonzero(is_window & (partition_ids == partition_id))
        for partition_id in range(n_partitions)
    )

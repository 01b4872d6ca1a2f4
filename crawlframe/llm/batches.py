"""Text processing helpers for Python workers: size-bounded batch slicing and vectorized word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

# Intermediate arrays use tens of bytes per byte of text. This slice size keeps them small and CPU cache-friendly.
_SLICE_BYTES = 1 << 19

# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose `sizes` sum to about `target_size`, excluding each slice's first item."""
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // target_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    )


def iter_slices(values: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts or lists into slices of roughly equal size. Individual values are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return split_by_size(sizes.fill_null(0).to_numpy() + 64, slice_bytes)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches at the boundaries that `iter_slices` computes for `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, since Spark accepts it but Python does not."""
    return make_valid_utf8(column).alias(column)


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    column: Column | str,
    result_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `function` to each slice of a column (see `iter_slices`). It must return one value per row."""

    @arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            function(values[row_slice])
            for values in batches
            for row_slice in iter_slices(values, slice_bytes)
        )
        # Workers are reused across tasks. Release pooled memory so idle workers don't hold what the next stage needs.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return apply_to_slices(column)


def broadcast_function(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array]
) -> BroadcastFunction:
    """Broadcast a function and its captured model so they are deserialized once per worker rather than per task."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(function),)

    return BroadcastFunction(spark.sparkContext.broadcast(CloudpickleWrapper()))


class BroadcastFunction:
    """A callable wrapper around a function stored in a broadcast variable."""

    def __init__(self, broadcast: Broadcast):
        self._broadcast = broadcast

    def __call__(self, values: pa.Array) -> pa.Array:
        return self._broadcast.value(values)

    def close(self) -> None:
        """Destroy the broadcast variable. Call only after all dependent results have been materialized."""
        self._broadcast.destroy()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of 64-bit symbols in O(log `window_size`) steps."""
    hashes, current_size = symbols, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = hashes[:-step] * HASH_MULTIPLIERS[0] + hashes[step:]
        hashes ^= hashes >> 31
        hashes *= HASH_MULTIPLIERS[1]
        current_size += step
    return hashes


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one half-open range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all values in the half-open ranges, along with the range index of each value."""
    range_indices = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        np.arange(len(range_indices))
        + (stops - np.cumsum(stops - starts))[range_indices],
        range_indices,
    )


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, split on ASCII whitespace. Null texts have no words."""

    vocabulary: pa.Array
    #: Each word's index in `vocabulary`.
    codes: np.ndarray
    #: Index of the text that each word belongs to.
    owners: np.ndarray
    #: Offset of each text's first word, followed by the total word count.
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        text_indices = text_indices[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            text_indices,
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]

    def within_text(self, window_size: int) -> np.ndarray:
        """Return a mask of the sliding windows of `window_size` words that do not cross a text boundary."""
        end_text_indices = self.owners[window_size - 1 :]
        return self.owners[: len(end_text_indices)] == end_text_indices

    def between(self, start: int, stop: int) -> list[str]:
        """Return the words at positions `[start, stop)`."""
        return (
            self.vocabulary.take(self.codes[start:stop])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

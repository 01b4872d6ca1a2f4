"""A Bloom filter of the visited set, stored as a table so that it can scale beyond a single machine.

It is a split-block filter: a URL sets one bit in each of the eight words of a single block. Building is an
aggregation and probing is a join, both keyed on block number. Two bytes per URL give about 0.1% false positives.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlframe.operators.skew import chunk_rows

_WORDS_PER_BLOCK = 8
_URLS_PER_BLOCK = 32


def build_seen_filter(visited: DataFrame) -> DataFrame:
    """Build a Bloom filter over `visited.url` and return its non-empty blocks as `(n_blocks, block, words)`."""
    n_blocks = max(1, math.ceil(visited.count() / _URLS_PER_BLOCK))
    words = ", ".join(
        f"bit_or({_build_bit_mask_sql(i)})" for i in range(_WORDS_PER_BLOCK)
    )
    blocks = (
        _with_bloom_hashes(visited.select("url"), n_blocks)
        .groupBy("block")
        .agg(expr(f"array({words}) AS words"))
    )
    # Coalesce to avoid many small files, whose footers would be larger than the filter data.
    n_files = math.ceil(n_blocks / chunk_rows(visited.sparkSession))
    return blocks.selectExpr(f"{n_blocks}L AS n_blocks", "*").coalesce(n_files)


def probe_seen_filter(candidates: DataFrame, seen_filter: DataFrame) -> DataFrame:
    """Add `maybe_seen` to candidates with distinct URLs. False means definitely unseen; true needs an exact lookup."""
    first_block = seen_filter.select("n_blocks").first()
    all_bits_set = " AND ".join(
        f"(words[{i}] & {_build_bit_mask_sql(i)}) != 0" for i in range(_WORDS_PER_BLOCK)
    )
    return (
        _with_bloom_hashes(candidates, first_block.n_blocks if first_block else 1)
        .join(seen_filter, "block", "left")
        .selectExpr(
            *candidates.columns, f"coalesce({all_bits_set}, false) AS maybe_seen"
        )
    )


def _with_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*", f"pmod(xxhash64(url), {n_blocks}L) AS block", "xxhash64(1, url) AS bits"
    )


def _build_bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))"

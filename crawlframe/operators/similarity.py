"""Jaccard similarity joins. Sets are kept as one row per element, so no set has to fit in a single task."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from crawlframe.operators.skew import ChunkedWindow, RunningAggregate, skew_join
from crawlframe.sources.scratch import materialize

# Sets sharing an element are salted into tiles of about this size, and each tile is compared in its own task.
_TILE_SETS = 1000

_HASHES_PER_BAND = 5


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets that meet the thresholds, as `(name_a, name_b, n_shared, similarity)`.

    `members` holds distinct rows of `(name, element)`; `name_a` sorts before `name_b`. Candidates come from prefix
    filtering (Xiao, Wang, Lin and Yu, 2008): with elements ordered by ascending frequency, two similar sets must share
    one that is followed by enough elements in both. Sets with only frequent elements still produce many candidates.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    window = ChunkedWindow.of(
        _filter_shared_members(members, max(min_size, min_shared)),
        ["name"],
        ["n_sets", "element"],
    )
    ranked = window.with_running(
        remaining=RunningAggregate("sum", "1", backward=True)
    ).rows
    pairs = _find_candidate_pairs(ranked.where(f"remaining >= {min_shared}"), threshold)
    return _verify_candidate_pairs(pairs, window.rows, threshold, min_shared)


def find_similar_sets_approx(
    members: DataFrame, min_similarity: float, min_size: int = 1, recall: float = 0.999
) -> DataFrame:
    """Approximate `find_similar_sets` using MinHash locality-sensitive hashing (LSH).

    A pair at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    Candidates match on a band of MinHash values, which is rare for dissimilar sets regardless of element frequency.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    shared_members = materialize(_filter_shared_members(members, min_size))
    return _verify_candidate_pairs(
        find_minhash_candidates(shared_members, threshold, recall),
        shared_members,
        threshold,
        min_shared=1,
    )


def find_minhash_candidates(
    shared_members: DataFrame, threshold: Fraction, recall: float
) -> DataFrame:
    """Return candidate pairs `(smaller, larger, sizes)` from rows of `(name, size, element)`.

    Elements unique to one set may be omitted, which can only increase the estimated similarity.
    """
    band_match_prob = float(threshold) ** _HASHES_PER_BAND
    n_bands = (
        math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )
    minhashes = ", ".join(
        f"min(xxhash64(hash, band, {i}))" for i in range(_HASHES_PER_BAND)
    )
    bands = materialize(
        shared_members.selectExpr("name", "size", "xxhash64(element) AS hash")
        .selectExpr("*", f"explode(sequence(1, {n_bands})) AS band")
        .groupBy("name", "size", "band")
        .agg(expr(f"xxhash64({minhashes}) AS element"), expr("count(*) AS remaining"))
        .where(_build_threshold_predicate("remaining", "remaining + size", threshold))
    )
    buckets = (
        bands.groupBy("element").agg(count("*").alias("n_sets")).where("n_sets > 1")
    )
    return _find_candidate_pairs(skew_join(bands, buckets, "element"), threshold)


def _verify_candidate_pairs(
    pairs: DataFrame, members: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    smaller_members = skew_join(
        pairs, members.selectExpr("name AS smaller", "element"), "smaller"
    )
    intersection = skew_join(
        smaller_members,
        members.selectExpr("name AS larger", "element"),
        ["larger", "element"],
    )
    return (
        intersection.groupBy("smaller", "larger", "sizes")
        .agg(count("*").alias("n_shared"))
        .where(
            f"n_shared >= {min_shared} AND {_build_threshold_predicate('n_shared', 'sizes', threshold)}"
        )
        .selectExpr(
            "least(smaller, larger) AS name_a",
            "greatest(smaller, larger) AS name_b",
            "n_shared",
            "n_shared / (sizes - n_shared) AS similarity",
        )
    )


def _filter_shared_members(members: DataFrame, min_size: int) -> DataFrame:
    """Keep members whose element occurs in multiple sets, adding the set's `size` and the element's `n_sets`."""
    members = materialize(members)
    set_sizes = (
        members.groupBy("name")
        .agg(count("*").alias("size"))
        .where(f"size >= {min_size}")
    )
    element_counts = (
        members.groupBy("element").agg(count("*").alias("n_sets")).where("n_sets > 1")
    )
    return skew_join(skew_join(members, set_sizes, "name"), element_counts, "element")


def _find_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share an element and would meet the threshold if all subsequent elements also matched."""
    n_tiles = f"ceil(n_sets / {_TILE_SETS})"
    smaller_sets = ranked.where(
        _build_threshold_predicate("remaining", "2 * size", threshold)
    ).selectExpr(
        "element",
        f"explode(sequence(0L, {n_tiles} - 1)) AS tile",
        "struct(size, name, remaining) AS a",
    )
    larger_sets = ranked.where(
        _build_threshold_predicate("remaining", "remaining + size", threshold)
    ).selectExpr(
        "element",
        f"pmod(xxhash64(name), {n_tiles}) AS tile",
        "struct(size, name, remaining) AS b",
    )
    return (
        smaller_sets.join(larger_sets, ["element", "tile"])
        .where(
            f"a < b AND {_build_threshold_predicate('least(a.remaining, b.remaining)', 'a.size + b.size', threshold)}"
        )
        .selectExpr("a.name AS smaller", "b.name AS larger", "a.size + b.size AS sizes")
        .distinct()
    )


def _build_threshold_predicate(
    overlap: str, total_size: str, threshold: Fraction
) -> str:
    """Build an exact integer Jaccard threshold predicate for two sets, given their overlap and combined size."""
    return f"{threshold.denominator} * {overlap} >= {threshold.numerator} * ({total_size} - {overlap})"

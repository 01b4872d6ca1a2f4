"""Near-duplicate document detection using SimHash and deletion-variant signatures.

When split into `max_distance // 2 + 1` segments, two fingerprints within that Hamming distance differ by at most one
bit in some segment. Each segment is indexed once per bit, with that bit as a wildcard, so the pair shares a signature.
An equi-join on signatures generates candidates, which are then verified by Hamming distance. Segments are up to
twice as long as exact matching would allow, which keeps chance collisions rare across billions of documents.

Every table here grows with the corpus and is far larger as a hash table than the on-disk size Spark uses for planning.
All joins therefore carry a sort-merge hint: they can spill to disk and build nothing in driver memory.
"""

from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct
from xxhash import xxh64_intdigest

from crawlframe.graph.components import label_connected_components
from crawlframe.llm.batches import map_slices, to_utf8_bytes
from crawlframe.llm.frames import DOCUMENT_KEY, join_on_expressions, select_keyed_texts
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, component_size)` for every row, ignoring other columns.

    Documents are connected when their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest `doc_id` in the connected component. Null and empty texts have fingerprint 0 and are matched normally;
    long texts are not truncated. A row with a null ID belongs to its component but is ignored when choosing the
    component ID. Duplicate rows are preserved, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group from `find_near_duplicate_groups`.

    Ties are broken by row contents, so the result is deterministic. All columns are returned unchanged.
    """
    key_counts = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicates, metrics = materialize_with_metrics(
        key_counts.where("NOT is_first OR count > 1"), ties="count_if(is_first)"
    )
    duplicates = duplicates.hint("merge")
    unique_docs = join_on_expressions(
        docs, duplicates.select(*DOCUMENT_KEY), "left_anti", **DOCUMENT_KEY
    )
    if not metrics["ties"]:
        return unique_docs
    tied_docs = join_on_expressions(
        docs,
        duplicates.where("is_first").select(*DOCUMENT_KEY),
        "left_semi",
        **DOCUMENT_KEY,
    )
    resolved_ties = tied_docs.groupBy("doc_id", "text").agg(
        expr("min_by(struct(*), to_json(struct(*))) AS row")
    )
    return unique_docs.union(resolved_ties.select("row.*"))


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Only ASCII letters are lowercased. A bit is set if it is set in the XXH64 of more than half the shingles, counting
    duplicates. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    return map_slices(partial(_compute_fingerprints, shingle_words), text_col, "bigint")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = 1000
) -> DataFrame:
    """Return all `(src, dst)` pairs of `fingerprint` values within Hamming distance `max_distance`, with `src < dst`.

    When more than `bucket_limit` fingerprints share a segment, its signature buckets are excluded from the self-join.
    Each oversized bucket is instead searched again on the bits outside that segment, so no pairs are missed.
    """
    n_segments, width = max_distance // 2 + 1, _BITS
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS signature", "fingerprint AS rest"
    )
    pair_dfs = []
    while True:
        segments = pending.selectExpr(
            "fingerprint", f"inline({_build_segments_sql(width, n_segments)})"
        )
        bucket_sizes = (
            segments.where("n_bits > 1").groupBy("scope", "n_bits", "segment").count()
        )
        hot_keys, metrics = materialize_with_metrics(
            _explode_wildcard_signatures(
                bucket_sizes.where(col("count") > bucket_limit)
            ).select("signature"),
            n_crowded="count(*)",
        )
        signatures = _explode_wildcard_signatures(segments)
        if not metrics["n_crowded"]:
            return reduce(
                DataFrame.union,
                pair_dfs,
                _find_verified_pairs(signatures, max_distance),
            ).distinct()
        hot_keys = hot_keys.hint("merge")
        pair_dfs.append(
            _find_verified_pairs(
                skew_join(signatures, hot_keys, "signature", "left_anti"), max_distance
            )
        )
        hot_rows = skew_join(signatures, hot_keys, "signature", "left_semi")
        pending = materialize(hot_rows.select(*pending.columns))
        width = width - width // n_segments


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each document to a component. Exact duplicates share a fingerprint, so the graph uses distinct ones."""
    fingerprints = materialize(
        select_keyed_texts(docs)
        .withColumn("fingerprint", fingerprint("text", shingle_words))
        .drop("text")
    )
    doc_key = struct(*DOCUMENT_KEY, "doc_id")
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), count("*").alias("size")
        )
    )
    edges = materialize(find_near_duplicate_pairs(vertices, max_distance))
    labels = (
        label_connected_components(edges)
        .withColumnRenamed("id", "fingerprint")
        .hint("merge")
    )

    def add_labels(df: DataFrame) -> DataFrame:
        return skew_join(df, labels, "fingerprint", "left").withColumn(
            "label", coalesce("label", "fingerprint")
        )

    components = (
        add_labels(vertices)
        .groupBy("label")
        .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
    )
    return skew_join(
        add_labels(fingerprints), components.hint("merge"), "label"
    ).withColumns(
        {
            "component_id": col("first.doc_id"),
            "component_size": col("size"),
            "is_first": doc_key == col("first"),
        }
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
        bit_weights = np.zeros(_BITS, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        ):
            bit_counts = (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            bit_weights += 2 * bit_counts.astype(np.int64) - len(hash_batch)
        return np.packbits(bit_weights > 0).view(np.int64).item()

    return pa.array(map(compute_simhash, to_utf8_bytes(texts)), pa.int64())


def _build_segments_sql(width: int, n_segments: int) -> str:
    """Build SQL that splits the low `width` bits of `rest` into segments, each paired with the remaining bits."""

    def extract_bits(low: int, high: int) -> str:
        return f"(shiftrightunsigned(rest, {low}) & {-1 if high - low == _BITS else (1 << high - low) - 1}L)"

    bounds = [width * i // n_segments for i in range(n_segments + 1)]
    segments = (
        f"""struct(xxhash64(signature, {i}) AS scope, {high - low} AS n_bits, {extract_bits(low, high)} AS segment,
            {extract_bits(0, low)} | shiftleft({extract_bits(high, width)}, {low}) AS rest)"""
        for i, (low, high) in enumerate(pairwise(bounds))
    )
    return f"array({', '.join(segments)})"


def _explode_wildcard_signatures(segments: DataFrame) -> DataFrame:
    """Explode each segment into one `signature` row per `wildcard` bit position."""
    variants = segments.withColumn(
        "wildcard", expr("explode(sequence(0, greatest(n_bits - 1, 0)))")
    )
    return variants.withColumn(
        "signature",
        expr("xxhash64(scope, wildcard, segment | shiftleft(1L, wildcard))"),
    )


def _find_verified_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and filter the candidate pairs by Hamming distance.

    Equal segments share all their signatures, so they are matched only on the first, where `hidden` is null.
    """
    masked_bit_sql = "if(wildcard = 0, NULL, getbit(segment, wildcard))"
    index = signatures.selectExpr(
        "signature", "fingerprint", f"{masked_bit_sql} AS hidden"
    )
    # Prevent a broadcast: Spark estimates the index at the size of the fingerprints, but it has 64 rows for each.
    dst_index = index.toDF("signature", "dst", "dst_bit").hint("merge")
    candidates = index.toDF("signature", "src", "src_bit").join(dst_index, "signature")
    return candidates.where(
        f"src < dst AND coalesce(src_bit != dst_bit, true) AND bit_count(src ^ dst) <= {max_distance}"
    ).select("src", "dst")

"""Build a prefix trie of conversation turns and compute the tokens that prefix sharing would save.

Texts are hashed before any shuffle, so each conversation becomes a path of digests, and duplicate paths are grouped
with a count. The distinct paths are sorted and split into equal-sized shards, which avoids skew: a first turn shared
by a third of all conversations simply spans many shards. Each shard maps its distinct prefix digests to slots with a
minimal perfect hash, scatters its counts into flat arrays and aggregates them bottom-up using an array of parent slots.

Only nodes on a shard's first and last paths can also appear in other shards. Each boundary node is owned by the last
shard that contains it, which makes all metrics additive across shards. These few rows are merged afterwards.

A conversation can be too long for one row or task, so the trie is also partitioned into depth bands. A conversation
has a separate path in each band, starting with its anchor: the node reached at the end of the previous band. Anchors
are treated as boundary nodes too. Their subtree totals are computed in a first pass over the deeper bands, then
carried up to the ends of the paths in the shallower bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    length,
    lit,
    shiftright,
    spark_partition_id,
)

from crawlframe.llm.batches import expand_ranges
from crawlframe.llm.perfect_hash import PerfectHash
from crawlframe.operators.skew import (
    ChunkedWindow,
    RunningAggregate,
    skew_join,
    get_target_parallelism,
)
from crawlframe.sources.scratch import materialize, materialize_with_metrics, release

_DIGEST_BYTES = 16
_ROOT_DIGEST = bytes(_DIGEST_BYTES)
_CONV_KEY = "struct(bigint(conv_id) AS conv_id) AS conv"
_CARRY_COLUMNS = ("more_leaves", "more_saved")
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_SHARD_NODE_SCHEMA = (
    "node binary, parent binary, depth bigint, n_tokens bigint, conv_id bigint, parent_conv_id bigint, "
    f"{', '.join(f'{name} bigint' for name in _SUM_COLUMNS)}, on_border boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames with the join key `node`, a digest of the turns leading to a node."""

    #: One row per distinct prefix of turns. A node's members are the conversations that start with that prefix.
    #:
    #: - `node`, `parent`, `depth`: the root has depth 0, no text and no parent.
    #: - `conv_id`, `parent_conv_id`: the minimum member id of the node and of its parent.
    #: - `n_tokens`: the token count of the node's last turn.
    #: - `n_convs`, `n_ends`, `n_children`: the number of members, members ending at this node, and child nodes.
    #: - `n_leaves`, `saved_tokens`: the leaf count and the tokens of all members but one, summed over the node and
    #:   its descendants.
    nodes: DataFrame
    #: `(conv_id, node)`: each conversation's terminal node. Conversations with the same node are duplicates.
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return `(node, ends_sha256)`, hashing the ascending, comma-separated ids that end at each node.

        Ids are concatenated in ranges of bounded size. The ranges must be hashed in order, but only one at a time.
        """
        ids_expr = "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        non_null_ends = self.ends.where("conv_id IS NOT NULL")
        ranges = non_null_ends.groupBy(
            "node", shiftright("conv_id", 12).alias("id_range")
        ).agg(F.expr(ids_expr))
        sorted_ranges = ranges.repartition("node").sortWithinPartitions(
            "node", "id_range"
        )
        return sorted_ranges.mapInArrow(
            _hash_id_ranges, "node binary, ends_sha256 string"
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    token_count: Column | None = None,
    shard_turns: int = 200_000,
    band_turns: int = 4096,
) -> PrefixTrie:
    """Build a prefix trie from `(conv_id, turn, role, text)` rows, comparing turns by role and text.

    `conv_ids` lists additional `conv_id`s to include even if they have no turns. `token_count` gives a turn's size and
    defaults to the number of code points in its text. If equal turns have different sizes, the maximum is used.

    A null role or text is treated as empty, and a null size as zero. Null turn numbers sort first, ties are broken
    deterministically, and duplicate rows count as separate turns. Rows with a null `conv_id` form one conversation,
    which is a node's minimum member only if it is the sole member. Texts of any length are compared in full, byte by
    byte, and need not be valid UTF-8. Conversations may have any number of turns. Other columns are ignored, and
    input with no conversations produces no nodes. `shard_turns` and `band_turns` do not affect the metrics, but
    digests are comparable only between tries built with the same `band_turns`.
    """
    segments = _pieces(_hash_turns(turns, token_count), conv_ids, band_turns)
    segments, metrics = materialize_with_metrics(segments, n_deep="count_if(top > 0)")
    compute_partials = partial(
        _compute_partial_aggregates, shard_turns=shard_turns, band_turns=band_turns
    )
    paths = segments.where("top = 0").withColumn(
        "path", concat(lit(_ROOT_DIGEST), "path")
    )
    if metrics["n_deep"]:
        deep_paths = materialize(_prepend_anchors(segments, band_turns))
        paths = _with_carried_totals(
            paths.unionByName(deep_paths), compute_partials(deep_paths), band_turns
        )
    end_node = _digest(
        f"concat(substr(path, 1, {_DIGEST_BYTES}), {_digest(f'substr(path, {_DIGEST_BYTES + 1})')})"
    )
    ends = paths.groupBy("conv.conv_id").agg(
        F.expr(f"max_by(if(size(sizes) = 0, path, {end_node}), top) AS node")
    )
    return PrefixTrie(_merge_boundary_nodes(compute_partials(paths)), ends)


def _digest(expr: str) -> str:
    return f"substr(unhex(sha2({expr}, 256)), 1, {_DIGEST_BYTES})"


def _hash_turns(turns: DataFrame, token_count: Column | None) -> DataFrame:
    """Return `(conv, turn, digest, size)`. Wrapping the id in the `conv` struct makes the join key null-safe."""
    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    hashed = turns.select(
        *(F.expr(_CONV_KEY), "turn"),
        F.expr(_digest(f"concat(octet_length({role}), ':', {role}, {text})")).alias(
            "digest"
        ),
        coalesce(length("text") if token_count is None else token_count, lit(0))
        .cast("bigint")
        .alias("size"),
    )
    if token_count is None:
        return hashed
    return skew_join(
        hashed.drop("size"),
        hashed.groupBy("digest").agg(F.max("size").alias("size")),
        "digest",
    )


def _pieces(
    hashed_turns: DataFrame, conv_ids: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return a row per conversation and band: start depth `top`, concatenated digests `path` and turn `sizes`."""
    conv_window = ChunkedWindow.of(hashed_turns, ["conv"], ["turn", "digest"])
    indexed = conv_window.with_running(
        place=RunningAggregate("sum", "1L", include_current=False)
    ).rows
    indexed = indexed.withColumn("top", col("place") - col("place") % band_turns)
    if conv_ids is not None:
        indexed = indexed.unionByName(
            conv_ids.selectExpr(_CONV_KEY, "0L AS top"), allowMissingColumns=True
        )
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(place, digest, size)) FILTER (WHERE digest IS NOT NULL))"
    )
    path_expr = (
        "unhex(array_join(transform(turns, _it -> hex(_it.digest)), '')) AS path"
    )
    return (
        indexed.groupBy("conv", "top")
        .agg(sorted_turns.alias("turns"))
        .selectExpr(
            "conv",
            "top",
            path_expr,
            "turns.size AS sizes",
            *(f"0L AS {name}" for name in _CARRY_COLUMNS),
        )
    )


def _prepend_anchors(segments: DataFrame, band_turns: int) -> DataFrame:
    """Return the segments below the first band, prefixed with anchors computed by chaining one digest per band."""
    full_segments = segments.where(F.size("sizes") == band_turns)
    band_digests = full_segments.selectExpr(
        "conv", f"top + {band_turns} AS top", f"{_digest('path')} AS anchor"
    )
    anchors = band_digests.repartition("conv").sortWithinPartitions("conv", "top")
    anchors = anchors.mapInArrow(
        partial(_chain_anchors, band_turns), band_digests.schema
    )
    return (
        segments.join(anchors, ["conv", "top"])
        .withColumn("path", concat("anchor", "path"))
        .drop("anchor")
    )


def _chain_anchors(
    band_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor = _ROOT_DIGEST
    for batch in batches:
        anchors = []
        for start_depth, band_digest in zip(
            batch["top"].to_pylist(), batch["anchor"].to_pylist()
        ):
            anchor = _descendant_digest(
                _ROOT_DIGEST if start_depth == band_turns else anchor, band_digest
            )
            anchors.append(anchor)
        yield batch.drop_columns("anchor").append_column(
            "anchor", pa.array(anchors, batch["anchor"].type)
        )


def _with_carried_totals(
    paths: DataFrame, deep_partials: DataFrame, band_turns: int
) -> DataFrame:
    """Propagate the totals of the band below each anchor to all shallower paths of the anchor's minimum `conv_id`.

    The band above already counts the anchor as a leaf, so one is subtracted from the leaf count.
    """
    anchor_totals = (
        deep_partials.where("parent IS NULL")
        .groupBy("node", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved"),
        )
    )
    anchor_totals = anchor_totals.selectExpr(
        _CONV_KEY, f"depth - {band_turns} AS top", "n_leaves - 1", "saved"
    )
    is_full = F.size("sizes") == band_turns
    keys = ["conv", "top"]
    running_sums = (
        f"sum({name}) OVER (PARTITION BY conv ORDER BY top DESC) AS {name}"
        for name in _CARRY_COLUMNS
    )
    totals = (
        paths.where(is_full)
        .select(*keys, *_CARRY_COLUMNS)
        .union(anchor_totals)
        .selectExpr(*keys, *running_sums)
        .distinct()
    )
    return paths.where(~is_full).unionByName(
        materialize(paths.where(is_full).drop(*_CARRY_COLUMNS).join(totals, keys))
    )


def _compute_partial_aggregates(
    paths: DataFrame, shard_turns: int, band_turns: int
) -> DataFrame:
    """Compute partial aggregates for each node in each shard."""
    distinct_paths = paths.groupBy("path", "top").agg(
        *(
            first("sizes").alias("sizes"),
            count("*").alias("n_copies"),
            F.min("conv.conv_id").alias("conv_id"),
        ),
        *(F.sum(name).alias(name) for name in _CARRY_COLUMNS),
    )
    n_partitions = get_target_parallelism(paths.sparkSession)
    # Range bounds are sampled, so materialize the partitions to keep them consistent across reads.
    partitioned = materialize(
        distinct_paths.repartitionByRange(n_partitions, "path").withColumn(
            "range_no", spark_partition_id()
        )
    )
    first_paths = partitioned.groupBy("range_no").agg(F.min("path").alias("path"))
    lookahead = first_paths.selectExpr(
        "lag(range_no) OVER (ORDER BY range_no) AS range_no", "path", "0L AS n_copies"
    )
    partials = materialize(
        partitioned.unionByName(lookahead.dropna(), allowMissingColumns=True)
        .repartitionById(n_partitions, "range_no")
        .sortWithinPartitions("path")
        .mapInArrow(
            partial(_build_shard_tables, shard_turns, band_turns), _SHARD_NODE_SCHEMA
        )
    )
    release(partitioned)
    return partials


def _merge_boundary_nodes(partials: DataFrame) -> DataFrame:
    """Merge the partial aggregates of boundary nodes and update their children's `parent_conv_id`.

    The band below an anchor adds to its child count and subtracts the conversations that continue from `n_ends`.
    """
    anchor_exprs = dict.fromkeys(_SUM_COLUMNS, "0") | {
        "n_children": "n_children",
        "n_ends": "-n_convs",
    }
    sums = (
        f"sum(if(parent IS NULL AND depth > 0, {expr}, {name})) AS {name}"
        for name, expr in anchor_exprs.items()
    )
    agg_exprs = (
        "max(parent) AS parent",
        "max(n_tokens) AS n_tokens",
        "min(conv_id) AS conv_id",
        *sums,
    )
    boundary_nodes = materialize(
        partials.where("on_border")
        .groupBy("node", "depth")
        .agg(*map(F.expr, agg_exprs))
    )
    nodes = (
        partials.where("NOT on_border")
        .drop("on_border")
        .unionByName(boundary_nodes, allowMissingColumns=True)
    )
    parents = boundary_nodes.selectExpr("node AS parent", "conv_id AS overall")
    joined = skew_join(nodes, parents, "parent", "left")
    return joined.withColumn(
        "parent_conv_id", coalesce("overall", "parent_conv_id")
    ).select(nodes.columns)


def _build_shard_tables(
    shard_turns: int, band_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition of sorted paths into single-anchor shards and yield each shard's nodes.

    The next partition's first path arrives last, as a lookahead row with `n_copies` set to 0.
    """
    shard, n_turns = [], 0
    for row in _rows(batches):
        anchor_changed = (
            shard and shard[0]["path"][:_DIGEST_BYTES] != row["path"][:_DIGEST_BYTES]
        )
        if n_turns >= shard_turns or anchor_changed or not row["n_copies"]:
            yield _TrieShard(shard, row["path"]).nodes(band_turns)
            shard, n_turns = [], 0
        if row["n_copies"]:
            shard.append(row)
            n_turns += len(row["sizes"]) + 1
    if shard:
        yield _TrieShard(shard, None).nodes(band_turns)


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _descendant_digest(anchor: bytes, turns_digest: bytes) -> bytes:
    """Return the digest of the node reached from an anchor by a sequence of turns."""
    return hashlib.sha256(anchor + turns_digest[:_DIGEST_BYTES]).digest()[
        :_DIGEST_BYTES
    ]


def _prefix_digests(path: bytes) -> bytes:
    """Return the concatenated node digests of every prefix of a path, from its anchor to the full path."""
    hasher = hashlib.sha256()
    digests = [path[:_DIGEST_BYTES]]
    for start in range(_DIGEST_BYTES, len(path), _DIGEST_BYTES):
        hasher.update(path[start : start + _DIGEST_BYTES])
        digests.append(_descendant_digest(digests[0], hasher.digest()))
    return b"".join(digests)


def _digests_to_matrix(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


class _TrieShard:
    """A trie of consecutive paths, stored as slot-indexed arrays. `next_path` is the first path of the next shard."""

    def __init__(self, rows: list[dict], next_path: bytes | None):
        prefixes = _digests_to_matrix(
            b"".join(_prefix_digests(row["path"]) for row in rows)
        )
        self._table = PerfectHash(
            _digests_to_matrix(np.unique(prefixes.view(f"V{_DIGEST_BYTES}")).tobytes())
        )
        self._slots, self._n_nodes = self._table.slots(prefixes), len(
            self._table.digests
        )
        self._rows = rows
        self._lengths = np.array([len(row["sizes"]) + 1 for row in rows])
        depths, self._owners = expand_ranges(
            np.zeros_like(self._lengths), self._lengths
        )

        self._depths = self._scatter(depths)
        self._parents = self._scatter(np.where(depths > 0, np.roll(self._slots, 1), -1))
        self._tokens = self._scatter(
            np.array([size for row in rows for size in (0, *row["sizes"])])
        )
        self._scatter(_digests_to_matrix(b"".join(row["path"] for row in rows)))

        self._is_own, last_slots = (
            np.ones(self._n_nodes, bool),
            self._slots[-self._lengths[-1] :],
        )
        if next_path is not None:
            lookahead = _digests_to_matrix(_prefix_digests(next_path))[
                : len(last_slots)
            ]
            self._is_own[last_slots[: len(lookahead)]] = (
                self._table.digests[last_slots[: len(lookahead)]] != lookahead
            ).any(axis=1)

    def nodes(self, band_turns: int) -> pa.RecordBatch:
        """Return the partial aggregates for each node in this shard."""
        n_ends = self._at_ends("n_copies")
        is_boundary = self._depths == band_turns
        is_boundary[self._slots[np.isin(self._owners, (0, len(self._rows) - 1))]] = True
        is_child = self._parents >= 0
        n_children = np.bincount(
            self._parents[is_child & self._is_own], minlength=self._n_nodes
        )
        n_convs = self._subtree_sums(n_ends)
        min_conv_ids = self._smallest_members()
        digests = pa.array(
            self._table.digests.view(f"V{_DIGEST_BYTES}").ravel().tolist(), pa.binary()
        )
        parents = pa.array(self._parents, mask=~is_child)
        return pa.record_batch(
            {
                "node": digests,
                "parent": digests.take(parents),
                "depth": self._depths + self._rows[0]["top"],
                "n_tokens": self._tokens,
                "conv_id": min_conv_ids,
                "parent_conv_id": min_conv_ids.take(parents),
                "n_convs": n_convs,
                "n_ends": n_ends,
                "n_children": n_children,
                "n_leaves": self._subtree_sums(
                    (self._is_own & (n_children == 0)) + self._at_ends("more_leaves")
                ),
                "saved_tokens": self._subtree_sums(
                    (n_convs - self._is_own) * self._tokens
                    + self._at_ends("more_saved")
                ),
                "on_border": is_boundary,
            }
        )

    def _at_ends(self, column: str) -> np.ndarray:
        """Return a slot-indexed array with each path's `column` value at its terminal node."""
        by_slot = np.zeros(self._n_nodes, np.int64)
        by_slot[self._slots[self._lengths.cumsum() - 1]] = [
            row[column] for row in self._rows
        ]
        return by_slot

    def _scatter(self, values: np.ndarray) -> np.ndarray:
        """Reindex per-prefix values by slot. Raise if a slot's values conflict, which indicates a hash collision."""
        by_slot = np.empty((self._n_nodes, *values.shape[1:]), values.dtype)
        by_slot[self._slots] = values
        if (by_slot[self._slots] != values).any():
            raise RuntimeError("two different prefixes have the same digest")
        return by_slot

    def _subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        deepest_first = np.argsort(-self._depths)
        for start, stop in pairwise(
            [0, *np.bincount(self._depths)[:0:-1].cumsum().tolist()]
        ):
            level = deepest_first[start:stop]
            np.add.at(sums, self._parents[level], sums[level])
        return sums

    def _smallest_members(self) -> pa.Array:
        ids = pa.array([row["conv_id"] for row in self._rows], pa.int64())
        order = pc.sort_indices(ids).to_numpy()
        min_ranks = np.full(self._n_nodes, len(ids))
        np.minimum.at(min_ranks, self._slots, np.argsort(order)[self._owners])
        return ids.take(order[min_ranks])


def _hash_id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ranges(node: bytes, ranges: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(ranges)["ids"].encode())
        for id_range in ranges:
            hasher.update(f",{id_range['ids']}".encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    digests = (
        hash_ranges(node, ranges)
        for node, ranges in groupby(_rows(batches), itemgetter("node"))
    )
    return map(pa.RecordBatch.from_pylist, batched(digests, 10_000))

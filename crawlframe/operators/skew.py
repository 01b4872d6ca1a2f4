"""Skew-tolerant joins and window functions, for data where one host or URL accounts for a large share of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from crawlframe.sources.scratch import materialize, materialize_with_metrics

CHUNK_ROWS_SETTING = "spark.crawlframe.chunkRows"

# The Bloom filter has at most 2 ** 18 64-bit words, which is enough for a few million keys.
_PREFILTER_WORD_BITS = 18
# Hash buckets per task. High enough that a bucket only exceeds the chunk size if it contains a large group.
_SLOTS_PER_TASK = 16


def chunk_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, "100000"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def skew_join(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split hot keys in `fact_df`.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step
    reuses the join's partitioning. Neither holds next to an aggregation on the join key, which is the case
    for most of our joins. Adding one bit of the key's hash to the join keys gives the join its own
    partitioning. A side that Spark measures to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = expr(f"xxhash64({', '.join(keys)}) < 0")
    left_df = fact_df.withColumn("_key_hash", key_hash)
    right_df = dim_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, [*keys, "_key_hash"], how).drop("_key_hash")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose `keys` are not in `keys_df`, without shuffling `df`. Matching rows are always kept.

    Use this before parsing or shuffling wide rows for a selective join. It broadcasts a fixed-size Bloom filter,
    so the false positive rate rises once `keys_df` exceeds the filter's capacity.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _PREFILTER_WORD_BITS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND ({bit_mask}) & ~_bits = 0"),
        "left_semi",
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of the SQL expression `value`, from the start of a group to the current row.

    With `backward`, it accumulates from the end of the group instead. A sum over an empty frame is 0.
    """

    function: Literal["sum", "max", "min"]
    value: str
    backward: bool = False
    include_current: bool = True

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        order_by = ", ".join(
            f"{column} {'DESC' if self.backward else 'ASC'}" for column in order
        )
        frame_end = "CURRENT ROW" if self.include_current else "1 PRECEDING"
        window_sql = f"""{self.function}({self.value}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""
        return expr(
            f"coalesce({window_sql}, 0)" if self.function == "sum" else window_sql
        )

    def combine(self, local_col: str, carry_col: str) -> Column:
        """Merge a chunk's partial aggregate with the carry-over from other chunks, which may be null."""
        if self.function == "sum":
            return expr(f"{local_col} + coalesce({carry_col}, 0)")
        return (
            greatest(local_col, carry_col)
            if self.function == "max"
            else least(local_col, carry_col)
        )


@dataclass(frozen=True)
class ChunkedWindow:
    """Window functions that scale to groups of any size.

    A standard window sorts each group in a single task. This class range-partitions the rows into chunks of
    roughly equal size, so a skewed group spans many chunks. Windows are evaluated within each chunk, and one
    carry-over row per chunk supplies the partial aggregate from the rest of the group.
    """

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    n_rows: int
    #: The last group of each chunk, as only these can continue into another chunk. None for a single chunk.
    border_groups: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> ChunkedWindow:
        """Create a window partitioned by the non-null columns `keys`. `order` must be unique within each group."""
        df, metrics = materialize_with_metrics(df, n_rows="count(*)")
        n_rows, spark = metrics["n_rows"], df.sparkSession
        n_chunks = min(
            math.ceil(n_rows / chunk_rows(spark)), get_target_parallelism(spark)
        )
        if n_chunks <= 1:
            return cls(df.withColumn("_chunk", lit(0)), keys, order, n_rows, None)
        # Range bounds are sampled, so materialize the chunk IDs to keep them stable across reads.
        partitioned_df = df.repartitionByRange(n_chunks, *keys, *order)
        chunked_df = materialize(
            partitioned_df.withColumn("_chunk", spark_partition_id())
        )
        border_groups = (
            chunked_df.groupBy("_chunk")
            .agg(F.max(struct(*keys)).alias("last"))
            .select("last.*")
        )
        return cls(chunked_df, keys, order, n_rows, border_groups)

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> ChunkedWindow:
        """Like `of`, for rows read directly from immutable files, which can be rescanned without materializing.

        Rows are counted per hash bucket of the group key. Only buckets larger than a chunk are materialized and
        range-partitioned; all other rows reach their window in a single shuffle.
        """
        spark = df.sparkSession
        bucket = pmod(
            xxhash64(*keys), lit(_SLOTS_PER_TASK * get_target_parallelism(spark))
        )
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        n_rows = sum(bucket_sizes.values())
        skew_threshold = max(chunk_rows(spark), n_rows / get_target_parallelism(spark))
        is_skewed = bucket.isin(
            [
                bucket_id
                for bucket_id, size in bucket_sizes.items()
                if size > skew_threshold
            ]
        )
        skewed_window = cls.of(df.where(is_skewed), keys, order)
        non_skewed_df = df.where(~is_skewed).withColumn("_chunk", lit(0))
        return replace(
            skewed_window,
            chunked=skewed_window.chunked.unionByName(non_skewed_df),
            n_rows=n_rows,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.chunked.drop("_chunk")

    def previous(self, *columns: str) -> RunningAggregate:
        """Build a lag: a struct of the previous row's order columns and `columns`, null on a group's first row."""
        return RunningAggregate(
            "max",
            f"struct({', '.join([*self.order, *columns])})",
            include_current=False,
        )

    def following(self, *columns: str) -> RunningAggregate:
        """Build a lead: a struct of the next row's order columns and `columns`, null on a group's last row."""
        return replace(self.previous(*columns), function="min", backward=True)

    def with_running(self, **aggregates: RunningAggregate) -> ChunkedWindow:
        """Add one column for each named running aggregate."""
        chunk_keys = [*self.keys, "_chunk"]
        df = self.chunked.withColumns(
            {name: agg.over(chunk_keys, self.order) for name, agg in aggregates.items()}
        )
        if self.border_groups is not None:
            df = (
                df.join(broadcast(self._carried(aggregates)), chunk_keys, "left")
                .withColumns(
                    {
                        name: agg.combine(name, f"_carried_{name}")
                        for name, agg in aggregates.items()
                    }
                )
                .select(*df.columns)
            )
        return replace(self, chunked=df)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carry-over from a group's other chunks. Both broadcasts have at most two rows per chunk."""
        chunk_totals_df = (
            self.chunked.join(
                broadcast(self.border_groups), list(self.keys), "left_semi"
            )
            .groupBy(*self.keys, "_chunk")
            .agg(
                *(
                    expr(f"{agg.function}({agg.value}) AS {name}")
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_cols = (
            replace(agg, value=name, include_current=False)
            .over(self.keys, ["_chunk"])
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        )
        return chunk_totals_df.select(*self.keys, "_chunk", *carry_cols)

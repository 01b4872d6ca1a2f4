"""Tables optimized for frequent small-batch key lookups: seen URLs, hosts, pages and captured responses.

Each table uses Spark's built-in layouts, all based on the hash of its key:

- `partitionBy` shard. A batch lists and reads only the shards for its keys, and shards are compacted independently.
- `bucketBy` key, one bucket per shard. A join or aggregation on the key does not shuffle the table, regardless of
  how many keys a batch has.
- `sortBy` cell, a hash subdivision of 1/1024 of a shard. The Parquet reader skips the row groups of other cells.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit
from pyspark.sql.types import StructType

from crawlframe.functions.sql import quote
from crawlframe.sources.scratch import NO_SUCCESS_FILE
from crawlframe.sources.store import Store, partition_value
from crawlframe.sources.tables import conform_to_schema

#: Minimum number of shards for a new table. Defaults to the number of cores in the cluster.
MIN_SHARDS_SETTING = "spark.crawlframe.minShards"

_SHARD_BYTES = 256 << 20
_MAX_SHARDS = 1 << 16
_CELLS_PER_SHARD = 1024
# Maximum number of cells in a pushed-down scan filter.
_MAX_PUSHDOWN_CELLS = 20_000
# Maximum size of the batch rows in one task's hash table, which cannot spill to disk.
_MOST_HASHED_BYTES = 64 << 20
_HASHED_ROW_OVERHEAD = 64
# Maximum on-disk size of a table whose keys are broadcast, since they pass through the driver again for every batch.
_MOST_BROADCAST_BYTES = 512 << 10
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(1 << 20),
    "parquet.block.row.count.limit": "10000",
}
# Partition folders are named like `shard_of_64=7`.
_SHARD_COLUMN_PREFIX = "shard_of_"


@dataclass(frozen=True)
class _KeyLocations:
    """The shards and cells of a table that a batch's keys hash to."""

    #: Estimated in-memory size of the batch's rows in each matching shard.
    n_bytes: dict[int, int]
    #: The matching cells, or None if there are too many for row group skipping to help.
    cells: list[int] | None

    @property
    def join_hint(self) -> str:
        return (
            "shuffle_hash"
            if max(self.n_bytes.values(), default=0) <= _MOST_HASHED_BYTES
            else "merge"
        )


class KeyedStore(Store):
    """A `Store` in which each table listed in `keys` is sharded and bucketed by its key column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        schemas: Mapping[str, str],
        keys: Mapping[str, str],
    ):
        super().__init__(spark, folder, schemas)
        self._keys = keys
        self._size = lru_cache(16 * _MAX_SHARDS)(self._files.size)

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        if table in self._keys and folders:
            return self._bucketed_scan(table, folders).drop("key_cell")
        return super().read_folders(table, folders)

    def near(self, table: str, lookup_keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `lookup_keys`. Only shard and cell IDs are collected for pruning."""
        if self.is_empty(table):
            return self.read(table)
        return self._within(
            table, self._footprint(table, lookup_keys.select(self._keys[table]))
        )

    def is_small(self, table: str) -> bool:
        """Return whether the table is within Spark's broadcast threshold, and so too small to be worth pruning."""
        return self._fits(table, _get_broadcast_threshold(self.spark))

    def for_join(self, table: str, lookup_keys: DataFrame) -> DataFrame:
        """Return the full table if it `is_small`, else only the rows matching `lookup_keys`, to minimize shuffling.

        The result has a sort-merge join hint. Values shared by many keys compress very well on disk, but a
        broadcast would decompress them all on the driver for every batch.
        """
        if self.is_small(table):
            return self._whole(table).hint("merge")
        key = self._keys[table]
        keys, stored = self.join_sides(
            table, self._typed(table, lookup_keys.select(key)).distinct()
        )
        return keys.join(stored, key).select(stored.columns).hint("merge")

    def join_sides(
        self, table: str, rows: DataFrame, like: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Prepare both sides of a join on the key: the batch's `rows` (one per key) and the pruned table (see `near`).

        The batch is repartitioned to match the table's buckets. If every partition is estimated to fit in memory, it
        is the build side of a shuffled hash join, and the stored rows are neither shuffled nor sorted. Otherwise a
        sort-merge join is used, whose cost is then proportional to the batch. Pass `like` as a proxy for the estimate
        when `rows` is expensive to compute twice.
        """
        if self.is_empty(table):
            return rows, self.read(table)
        partitioned_rows = rows.repartition(
            _parse_shard_count(self.paths(table)), self._keys[table]
        )
        if self.is_small(table):
            return partitioned_rows.hint("merge"), self.read(table)
        locations = self._footprint(table, rows if like is None else like)
        return partitioned_rows.hint(locations.join_hint), self._within(
            table, locations
        )

    def unseen(self, table: str, offers: DataFrame) -> DataFrame:
        """Return the rows of `offers` whose key is not in the table. Keys must be unique on both sides.

        `offers` is evaluated more than once. If it is estimated to be small, it is broadcast against the matching
        shards, so no tasks are launched for the other shards.
        """
        key = self._keys[table]
        if self._is_tiny(table):
            return offers.join(self._whole(table).select(key), key, "left_anti")
        if self.is_small(table):
            return _anti_join(*self.join_sides(table, offers), key)
        locations = self._footprint(table, offers)
        n_shards = _parse_shard_count(self.paths(table))
        stored_keys = self._within(table, locations).select(key)
        if 2 * len(locations.n_bytes) <= n_shards and sum(
            locations.n_bytes.values()
        ) <= _get_broadcast_threshold(self.spark):
            matched_keys = stored_keys.join(
                broadcast(offers.select(key)), key, "left_semi"
            )
            return offers.join(broadcast(matched_keys), key, "left_anti")
        return _anti_join(
            offers.repartition(n_shards, key).hint(locations.join_hint),
            stored_keys,
            key,
        )

    def tidy(
        self,
        table: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        min_commits: int = 12,
    ) -> None:
        """Compact only the shards that have accumulated at least `min_commits` commits.

        Compaction is size-tiered: a folder is rewritten only once at least as much data has been added after it, so
        each row is rewritten a logarithmic number of times. `combine` merges rows with the same key. A table whose
        shards have grown too large is rewritten with more shards.
        """
        by_shard = defaultdict(list)
        combine = combine or (lambda rows: rows)
        for folder in self.paths(table):
            by_shard[partition_value(folder)].append(folder)
        sampled_sizes = [
            sum(map(self._size, folders)) for folders in list(by_shard.values())[:2]
        ]
        if (
            sampled_sizes
            and min(sampled_sizes) > 4 * _SHARD_BYTES
            and len(by_shard) < _MAX_SHARDS
        ):
            self.commit(replace={table: combine(self.read(table))})
        elif to_compact := [
            folder
            for folders in by_shard.values()
            for folder in self._piled(folders, min_commits)
        ]:
            self.commit(
                append={table: combine(self.read_folders(table, to_compact))},
                retire=to_compact,
            )

    def _fits(self, table: str, max_bytes: int) -> bool:
        return all(
            size <= max_bytes for size in accumulate(map(self._size, self.paths(table)))
        )

    def _is_tiny(self, table: str) -> bool:
        return self._fits(
            table, min(_get_broadcast_threshold(self.spark), _MOST_BROADCAST_BYTES)
        )

    def _whole(self, table: str) -> DataFrame:
        """Read the full table as plain Parquet files, without bucketing metadata."""
        if not (folders := self.paths(table)):
            return self.read(table)
        return self.spark.read.load(
            _merged(folders), "parquet", self._schemas[table], recursiveFileLookup=True
        )

    def _typed(self, table: str, rows: DataFrame) -> DataFrame:
        """Cast the key column to the table's key type, because its hash depends on the type."""
        key = self._keys[table]
        return rows.withColumn(
            key, col(key).cast(StructType.fromDDL(self._schemas[table])[key].dataType)
        )

    def _footprint(self, table: str, rows: DataFrame) -> _KeyLocations:
        """Locate the keys of `rows` in a single job that collects one row of bounded size per shard."""
        key = self._keys[table]
        n_shards = _parse_shard_count(self.paths(table))
        max_cells = min(_MAX_PUSHDOWN_CELLS, n_shards * _CELLS_PER_SHARD // 8)
        max_cells_per_shard = 8 + 2 * max_cells // n_shards
        size_sql = f"octet_length(string(struct(*))) + {_HASHED_ROW_OVERHEAD + 8 * len(rows.columns)} AS n_bytes"
        shard_stats = (
            self._typed(table, rows)
            .selectExpr(_build_cell_sql(key, n_shards), size_sql)
            .groupBy((col("key_cell") % n_shards).alias("shard"))
            .agg(
                F.sum("n_bytes"),
                F.slice(collect_set("key_cell"), 1, max_cells_per_shard + 1),
            )
            .collect()
        )
        cells = [cell for *_, cell_ids in shard_stats for cell in cell_ids]
        can_push_down = len(cells) <= max_cells and all(
            len(cell_ids) <= max_cells_per_shard for *_, cell_ids in shard_stats
        )
        return _KeyLocations(
            {shard: n_bytes for shard, n_bytes, _ in shard_stats},
            cells if can_push_down else None,
        )

    def _within(self, table: str, locations: _KeyLocations) -> DataFrame:
        folders = [
            folder
            for folder in self.paths(table)
            if int(partition_value(folder)) in locations.n_bytes
        ]
        if not folders or locations.cells is None:
            return self.read_folders(table, folders)
        cell_filter = f"key_cell IN ({','.join(map(str, locations.cells))})"
        return self._bucketed_scan(table, folders).where(cell_filter).drop("key_cell")

    def _piled(self, folders: list[str], min_commits: int) -> list[str]:
        for start in range(len(folders) - min_commits + 1):
            if self._size(folders[start]) <= sum(map(self._size, folders[start + 1 :])):
                return folders[start:]
        return []

    def _bucketed_scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        relative_paths = [
            folder.removeprefix(f"{self.folder}/") for folder in _merged(folders)
        ]
        location = quote(
            f"{self._files.qualified(self.folder)}/{{{','.join(relative_paths)}}}"
        )
        with _temporary_table(self.spark) as temp_table:
            self.spark.sql(f"""
                CREATE TABLE {temp_table} ({self._schemas[table]}, key_cell int) USING parquet
                CLUSTERED BY ({self._keys[table]}) INTO {_parse_shard_count(folders)} BUCKETS
                OPTIONS (recursiveFileLookup true) LOCATION {location}""")
            return self.spark.table(temp_table)

    def _write(
        self, rows: DataFrame, table: str, path: str, is_replacement: bool
    ) -> list[str]:
        if table not in self._keys:
            return super()._write(rows, table, path, is_replacement)
        key = self._keys[table]
        rows = conform_to_schema(rows, self._schemas[table])
        n_shards = (
            _estimate_shard_count(rows)
            if is_replacement or self.is_empty(table)
            else _parse_shard_count(self.paths(table))
        )
        shard_col = f"{_SHARD_COLUMN_PREFIX}{n_shards}"
        partitioned_rows = rows.repartition(n_shards, key).selectExpr(
            "*", _build_cell_sql(key, n_shards)
        )
        writer = partitioned_rows.withColumn(
            shard_col, col("key_cell") % n_shards
        ).write.partitionBy(shard_col)
        with _temporary_table(self.spark) as temp_table:
            writer.bucketBy(n_shards, key).sortBy("key_cell", key).saveAsTable(
                temp_table,
                "parquet",
                path=self._files.qualified(path),
                **NO_SUCCESS_FILE,
                **_SMALL_ROW_GROUPS,
            )
        return self._files.subfolders(path, 1)


def materialize_keyed_table(
    rows: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Materialize the static side of a stream-static join in a scratch table and return its `for_join` lookup."""
    store = KeyedStore(
        rows.sparkSession,
        None,
        {"rows": rows.schema.toNullable().toDDL()},
        {"rows": key},
    )
    store.commit(append={"rows": rows})
    return partial(store.for_join, "rows")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark supports bucketing only through its catalog. The files and query plans remain valid after the drop.
    """
    name = f"crawlframe_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _anti_join(partitioned_rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Anti-join using a left join and a null filter.

    The optimizer would push a native anti-join below the repartition, and could not use its left side as the build side.
    """
    joined = partitioned_rows.join(
        stored.select(key).withColumn("_is_seen", lit(True)), key, "left"
    )
    return joined.where("_is_seen IS NULL").drop("_is_seen")


def _merged(folders: Sequence[str]) -> list[str]:
    """Collapse a commit's shard paths into their parent folder when all of its shards are included."""
    n_shards = _parse_shard_count(folders)
    by_commit = defaultdict(list)
    for folder in folders:
        by_commit[folder.rpartition("/")[0]].append(folder)
    return [
        folder
        for parent, shards in by_commit.items()
        for folder in ([parent] if len(shards) == n_shards else shards)
    ]


def _build_cell_sql(key: str, n_shards: int) -> str:
    """Build the `key_cell` expression. Spark buckets by `hash`, so `key_cell % n_shards` is both shard and bucket."""
    return f"pmod(hash({key}), {n_shards * _CELLS_PER_SHARD}) AS key_cell"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _parse_shard_count(folders: Sequence[str]) -> int:
    return int(folders[0].rpartition(_SHARD_COLUMN_PREFIX)[2].partition("=")[0])


def _estimate_shard_count(rows: DataFrame) -> int:
    """Estimate the shard count from the number of cores and, where Spark has statistics, the input file size."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    min_shards = int(
        spark.conf.get(MIN_SHARDS_SETTING, str(spark.sparkContext.defaultParallelism))
    )
    return min(
        max(min_shards, sum(size for size in sizes if size < 1 << 60) // _SHARD_BYTES),
        _MAX_SHARDS,
    )

"""Incrementally written Parquet tables that stay readable if a job is interrupted at any point.

Each table assumes a single writer. Neither type deletes data committed by an earlier run.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from riskloom.functions.columns import column
from riskloom.operators.joins import join_lookup
from riskloom.sources.filesystem import (
    list_dir,
    list_completed_dirs,
    get_dir_size,
    is_write_complete,
)
from riskloom.sources.tables import write_parquet

BATCH_NO_COL = "batch_no"


class BatchTable:
    """An append-only table with one directory per batch number, which makes writes idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{BATCH_NO_COL}={batch_no}"

    def write(self, df: DataFrame, batch_no: int) -> int:
        """Write a batch, overwriting any earlier attempt, and return its row count."""
        return write_parquet(df, self._folder(batch_no))

    def _finished(self) -> list[int]:
        parts = (
            name.partition("=") for name in list_completed_dirs(self.spark, self.path)
        )
        return [int(number) for prefix, _, number in parts if prefix == BATCH_NO_COL]

    def next_batch_no(self) -> int:
        """Return the batch number that follows the last committed batch."""
        return max(self._finished(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_dirs = [self._folder(batch_no) for batch_no in self._finished()]
        if not batch_dirs:
            raise FileNotFoundError(f"No finished batch at {self.path}")
        return self.spark.read.parquet(*batch_dirs)


class _TableVersion(NamedTuple):
    number: int
    kind: str
    folder: str


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key, writing only changed rows.

    The table directory holds numbered versions: full snapshots, and deltas on top of the last
    snapshot. A version becomes visible once its write completes. On read, the latest change for
    each key replaces all snapshot rows with that key.

    Every `compact_after` deltas are merged into one. The snapshot is rewritten only once the deltas
    reach `rewrite_share` of its size. `superseded` lists what a retention job may then delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        compact_after: int = 24,
        rewrite_share: float = 0.25,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.compact_after = compact_after
        self.rewrite_share = rewrite_share

    def _versions(self) -> list[_TableVersion]:
        parts = (
            (name, *name.partition("-")) for name in list_dir(self.spark, self.path)
        )
        return sorted(
            _TableVersion(int(number), kind, f"{self.path}/{name}")
            for name, number, _, kind in parts
            if number.isdigit()
        )

    def _current(self) -> list[str]:
        """Return the directories of the last committed snapshot and its active deltas."""
        delta_dirs, found_merged = [], False
        for version in reversed(self._versions()):
            if version.kind == "snapshot":
                if is_write_complete(self.spark, version.folder):
                    return [version.folder, *reversed(delta_dirs)]
            elif not found_merged and is_write_complete(self.spark, version.folder):
                delta_dirs.append(version.folder)
                found_merged = version.kind == "merged"
        return []

    def superseded(self) -> list[str]:
        """Return the obsolete version directories. Reads already in progress may still use them."""
        all_dirs = [version.folder for version in self._versions()]
        active_dirs = self._current()
        older_dirs = all_dirs[: all_dirs.index(active_dirs[-1])] if active_dirs else []
        return [directory for directory in older_dirs if directory not in active_dirs]

    def _next_number(self) -> int:
        return max((version.number for version in self._versions()), default=0) + 1

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._current())

    def replace(self, df: DataFrame) -> int:
        """Replace the table's contents with `df`, which may contain duplicate keys."""
        return write_parquet(df, f"{self.path}/{self._next_number():08d}-snapshot")

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> int:
        """Upsert the rows of `df` and delete the keys in `deleted`, in a single commit.

        Keys must be non-null and unique across both inputs. Returns the number of keys changed.
        """
        active_dirs = self._current()
        if not active_dirs:
            return self.replace(df)
        delta = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(column(self.key), lit(True).alias("_deleted"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        version_no = self._next_number()
        changed_count = write_parquet(
            delta.withColumn("_version", lit(version_no)),
            f"{self.path}/{version_no:08d}-change",
        )
        if len(active_dirs) >= self.compact_after:
            self._tidy()
        return changed_count

    def _tidy(self) -> None:
        snapshot_dir, *delta_dirs = self._current()
        delta_bytes = sum(
            get_dir_size(self.spark, directory) for directory in delta_dirs
        )
        if delta_bytes >= self.rewrite_share * get_dir_size(self.spark, snapshot_dir):
            self.compact()
        else:
            merged = self._latest(self.spark.read.parquet(*delta_dirs))
            write_parquet(merged, f"{self.path}/{self._next_number():08d}-merged")

    def compact(self) -> None:
        """Compact the deltas into a new snapshot, so that reads become a plain scan."""
        self.replace(self.read())

    def _latest(self, deltas: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(column(self.key)).orderBy(desc("_version"))
        ranked = deltas.withColumn("_age", row_number().over(newest_first))
        return ranked.filter("_age = 1").drop("_age")

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        active_dirs = self._current()
        if not active_dirs:
            raise FileNotFoundError(f"No stored table at {self.path}")
        snapshot = self.spark.read.parquet(active_dirs[0])
        if len(active_dirs) == 1:
            return snapshot
        deltas = self.spark.read.parquet(*active_dirs[1:])
        latest = (
            self._latest(deltas).filter("NOT _deleted").drop("_version", "_deleted")
        )
        changed_keys = deltas.select(column(self.key))
        return join_lookup(snapshot, changed_keys, self.key, "left_anti").unionByName(
            latest
        )

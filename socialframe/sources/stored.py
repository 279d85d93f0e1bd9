"""Stored tables with one row per key, updated batch by batch.

A batch of changes is written to a folder of its own, named by its number, so
a batch that is replayed after a failure replaces itself and is never applied
twice. ``compact`` folds the batches written so far into a base with one row
per key. Readers take the newest complete base and the batches after it, so
the work of a read follows the table's size and not its history.

Compaction also removes what neither readers nor a replay of the last batches
need, as far as the same process wrote it: everything the base before the newest
one covers. Folders left by earlier runs stay until whoever owns the table
removes them. A result read lazily must be used before two more bases are written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGES = {"sum": F.sum, "max": F.max}
# Batches that readers merge at most before the next base is written.
COMPACT_EVERY = 20
# Folders written by this process, the only ones that it may remove.
_written: set[str] = set()


class _Folders:
    """The numbered folders of a table, listed once; only those that matter are checked for completeness."""

    def __init__(self, spark: SparkSession, table: str):
        self.table, self.path = table, spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self.path(table)
        self.files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in self.files.listStatus(root)] if self.files.exists(root) else []
        self.numbers = {kind: sorted((int(name.split("-")[1]) for name in names if name.startswith(f"{kind}-")), reverse=True)
                        for kind in ("base", "batch")}

    def name(self, kind: str, number: int) -> str:
        return f"{self.table}/{kind}-{number:012d}"

    def is_complete(self, kind: str, number: int) -> bool:
        return self.files.exists(self.path(f"{self.name(kind, number)}/_SUCCESS"))

    def newest(self, kind: str, up_to: int | None = None) -> int:
        """The highest complete number, or -1."""
        return next((n for n in self.numbers[kind] if (up_to is None or n <= up_to) and self.is_complete(kind, n)), -1)

    def batches_after(self, base: int, up_to: int | None = None) -> list[int]:
        return [n for n in reversed(self.numbers["batch"])
                if n > base and (up_to is None or n <= up_to) and self.is_complete("batch", n)]

    def remove_covered(self, base: int) -> None:
        """Remove what this process wrote and base number ``base`` covers, except that base."""
        for kind, numbers in self.numbers.items():
            for number in numbers:
                folder = self.name(kind, number)
                if folder in _written and (number < base or (kind == "batch" and number == base)):
                    self.files.delete(self.path(folder), True)
                    _written.discard(folder)


@dataclass(frozen=True)
class StoredTable:
    """How rows with equal ``keys`` merge: every other column by ``sum`` or ``max``.

    Rows that consist of keys alone are stored once. Without keys the table is a
    plain log, in which every row stays.
    """

    schema: str
    keys: tuple[str, ...] = ()
    merges: dict[str, str] = field(default_factory=dict)

    def merge(self, rows: DataFrame) -> DataFrame:
        if not self.merges:
            return rows.select(*self.keys).distinct() if self.keys else rows
        return rows.groupBy(*self.keys).agg(*(MERGES[how](name).alias(name) for name, how in self.merges.items()))

    def next_batch(self, spark: SparkSession, table: str) -> int:
        """The number that follows the last complete batch."""
        folders = _Folders(spark, table)
        return max(folders.newest("base"), folders.newest("batch")) + 1

    def upsert(self, changes: DataFrame, table: str, batch: int | None = None) -> int:
        """Write changes as the batch of the given number, by default the next one, and return that number."""
        if batch is None:
            batch = self.next_batch(changes.sparkSession, table)
        self._write(self.merge(changes), f"{table}/batch-{batch:012d}")
        return batch

    @staticmethod
    def _write(rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        _written.add(folder)

    def read(self, spark: SparkSession, table: str, up_to: int | None = None) -> DataFrame:
        """The merged rows, on request only as they were after batch ``up_to``."""
        folders = _Folders(spark, table)
        base = folders.newest("base", up_to)
        bases = [folders.name("base", base)] if base >= 0 else []
        batches = [folders.name("batch", n) for n in folders.batches_after(base, up_to)]
        if not bases and not batches:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*bases, *batches)
        return self.merge(rows) if batches else rows

    def compact(self, spark: SparkSession, table: str, every: int = COMPACT_EVERY) -> None:
        """Write a new base once ``every`` batches have come since the last one."""
        folders = _Folders(spark, table)
        base = folders.newest("base")
        batches = folders.batches_after(base)
        if self.keys and len(batches) >= every:
            self._write(self.read(spark, table), folders.name("base", batches[-1]))
            folders.remove_covered(base)

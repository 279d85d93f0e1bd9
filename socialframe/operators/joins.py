"""Join helpers: size checks before broadcasts, and lookups that can be split at a popular key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
# About as many rows as one task groups and sorts in memory.
ROWS_PER_TASK = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    The count stops early (``limit``), so a large side costs one bounded pass;
    beyond the bound the side is returned unchanged and joins shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(lookup: DataFrame) -> DataFrame:
    """Free a grouped table from its partitioning by key before it is joined on that key.

    Grouping leaves a table partitioned by its key, and a join on the key reuses
    this. Spark then has no shuffle of its own to measure, so the rows of a very
    popular key stay in one task. Once the table is spread evenly, the join
    shuffles both sides: adaptive execution broadcasts this one if it turns out
    small, and else splits the partition of a hot key. It costs one shuffle of a
    table with one row per key.
    """
    return lookup.hint("rebalance")


def dealt(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal ``df`` by ``key`` over tasks that then unpack its arrays into about ``rows`` rows in all.

    Adaptive execution sizes tasks by what is shuffled. Where short arrays become many
    rows afterwards, such tasks run out of memory and write everything to disk again.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, rows // ROWS_PER_TASK + 1), key)


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a global aggregate, which has one row by construction."""
    return F.broadcast(df)

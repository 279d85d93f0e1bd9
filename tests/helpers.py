"""Row normalisation shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(norm_value(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duckdb_connection(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_bag(con, sql: str) -> Counter:
    return bag(con.execute(sql).fetchall())


def first_difference(left: Counter, right: Counter, n: int = 5) -> str:
    only_left = list((left - right).items())[:n]
    only_right = list((right - left).items())[:n]
    return f"only in first: {only_left}\nonly in second: {only_right}"


def shuffled_bytes(df) -> int:
    """Run ``df`` and add up the size of the rows that the exchanges of its final plan wrote."""
    df.collect()

    def total(node) -> int:
        inner = node.getClass().getSimpleName()
        if inner == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if inner.endswith("QueryStageExec"):
            return total(node.plan())
        if inner == "ReusedExchangeExec":
            return 0
        size = node.metrics().get("dataSize")
        children = node.children()
        return (size.get().value() if size.isDefined() else 0) + sum(total(children.apply(i)) for i in range(children.size()))

    return total(df._jdf.queryExecution().executedPlan())


def largest_broadcast(df) -> int:
    """Run ``df`` and return the size in bytes of the largest table that its final plan sent whole to every task."""
    df.collect()
    largest, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "BroadcastExchangeExec":
            largest = max(largest, node.metrics().apply("dataSize").value())
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return largest

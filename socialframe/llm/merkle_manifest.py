"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each group of rows (a source, say) has a tree of its own whose leaves lie in id
order, and the group roots are the leaves of one more tree. A row's place in
base 3 says where it hangs: its lowest digit tells it from its siblings, the
next one its parent from the parent's siblings, and so on. Blocks of 729 leaves
are therefore built by grouping one digit away after the other, each time
nesting the children in the parent's row, and a block's proofs are read off the
nested row without a join. Block roots are the leaves of the next tier, so a
group of any size is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from socialframe.session import SavedTable

FAN = 3
DIGITS = 6
BLOCK = FAN ** DIGITS
STEPS = "array<struct<place: int, siblings: array<string>>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) over the values in order, each written as its length in
    UTF-8 bytes, a colon and its text, or as ``-`` if null, so that no two rows read alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf digest and a proof; it is the tree's root if the row is unchanged."""
    def climb(digest: Column, step: Column) -> Column:
        place, siblings = step["place"], step["siblings"]
        return F.sha2(F.concat(F.array_join(F.slice(siblings, F.lit(1), place), ""), digest,
                               F.array_join(F.slice(siblings, place + 1, F.lit(FAN)), "")), 256)
    return F.aggregate(proof, leaf, climb)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all sibling digests of a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.flatten(proof["siblings"]), ""), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Replace the ``order`` columns by ``rank``, a row's place in its ``tree``, and ``n``, the tree's size.

    A range sort spreads large trees over many tasks; places follow from the
    position in a task and the number of rows of the tree in the tasks before.
    """
    placed = SavedTable(rows.orderBy("tree", *order).drop(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "merkle-order").df
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("size").over(tree).alias("n"))
    return placed.join(shifts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop(
        "part", "at", "shift")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """``tree, rank, n, digest, item`` → one row per block: ``tree, block, n, digest, kids``.

    Level k joins nodes only in trees that still have several there, which is where n > 3**k.
    """
    digits = [f"d{k}" for k in range(DIGITS)]
    level = nodes.select("tree", "n", F.expr(f"rank div {BLOCK}").alias("block"), "digest", F.col("item").alias("kids"),
                         *(F.expr(f"cast(rank div {FAN ** k} % {FAN} as int)").alias(d) for k, d in enumerate(digits)))
    level = level.repartition("tree", "block")
    for k, digit in enumerate(digits):
        level = level.groupBy("tree", "block", "n", *digits[k + 1:]).agg(
            F.array_sort(F.collect_list(F.struct(digit, "digest", "kids"))).alias("kids"))
        level = level.withColumn("digest", F.when(F.col("n") > FAN ** k, F.sha2(F.array_join("kids.digest", ""), 256))
                                 .otherwise(F.col("kids")[0]["digest"]))
    return level


def _proofs(kids: Column, level: int, steps: Column) -> Column:
    """The leaves below ``kids`` as ``digest, item, steps``; ``steps`` leads from their parent to the root."""
    def visit(kid: Column, place: Column) -> Column:
        siblings = F.filter(kids["digest"], lambda _, k: k != place)
        step = F.array(F.struct(place.cast("int").alias("place"), siblings.alias("siblings")))
        path = F.when(F.col("n") > FAN ** level, F.concat(step, steps)).otherwise(steps)
        return (_proofs(kid["kids"], level - 1, path) if level else
                F.struct(kid["digest"].alias("digest"), kid["kids"].alias("item"), path.alias("steps")))
    below = F.transform(kids, visit)
    return F.flatten(below) if level else below


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Block tables from the leaves up, until every tree is a single block."""
    tiers = []
    while not tiers or not tiers[-1].where(f"n > {BLOCK}").isEmpty():
        if tiers:
            nodes = tiers[-1].select("tree", F.col("block").alias("rank"), F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"),
                                     "digest", F.struct("tree", "block").alias("item"))
        tiers.append(SavedTable(_roll_up(nodes), "merkle-blocks").df)
    return tiers


def manifest(leaves: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """All columns of ``leaves`` plus ``subroot``, ``root`` and ``proof``; columns of these names are replaced.

    Leaves lie in order of their id, nulls first, ties by digest; repeated rows
    are leaves of their own. While a group has several nodes, every three
    neighbours become the digest of their digests (a last one or two as well).
    Group roots, in bytewise order of the group, null first, are joined to
    ``root`` alike. ``proof`` has a step per level: the node's ``place`` among its
    neighbours and the digests of its ``siblings``. An empty table gives no rows.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    names = leaves.columns
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    # Saved first, because sorting reads its input twice.
    rows = SavedTable(leaves.select(group.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
                                    F.struct(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names))).alias("item")),
                      "merkle-leaves").df.withColumn("tie", F.col("digest"))
    of_rows = _tiers(_ranked(rows, "id", "tie"))
    subroots = of_rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest",
                                  F.struct("tree", "block").alias("item"))
    of_groups = _tiers(_ranked(subroots, "id"))

    known = of_groups[-1].select("tree", "block", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"),
                                 F.lit("").alias("subroot"))
    tiers = [*of_rows, *of_groups]
    for k in reversed(range(len(tiers))):
        found = (tiers[k].join(known, ["tree", "block"])
                 .select("root", "subroot", F.explode(_proofs(F.col("kids"), DIGITS - 1, F.col("steps"))).alias("leaf")))
        if k:
            subroot = F.col("leaf.digest") if k == len(of_rows) else F.col("subroot")
            known = found.select("leaf.item.tree", "leaf.item.block", "root", subroot.alias("subroot"), "leaf.steps")
    return found.select(*(F.col(f"leaf.item.c{k}").alias(c) for k, c in enumerate(names)), "subroot", "root",
                        F.col("leaf.steps").alias("proof"))

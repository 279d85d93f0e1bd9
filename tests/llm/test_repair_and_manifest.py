"""Chat repair against trying all edits, and Merkle proofs against a plain tree. All chats and rows are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from socialframe.llm import conversation_repair, merkle_manifest


@cache
def cheapest(rows, state="", inserts=0):
    """Cost and edits, trying every edit at every turn of ``(role initial, fault)``."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
    ways = [(0, "")] if not rows and state in ("", "a") else []
    steps = [(5, "I", rows, following[-1], inserts + 1)] if inserts < 2 else []
    if rows:
        (role, fault), rest = rows[0], rows[1:]
        steps.append((2, "D", rest, state, 0))
        if fault in ".t":
            cut = 5 * (fault == "t")
            steps.append((1 + cut, "R", rest, following[-1], 0))
            if role in following:
                steps.append((cut, "K", rest, role, 0))
    for cost, edit, *then in steps:
        if (way := cheapest(*then)) is not None:
            ways.append((cost + way[0], edit + way[1]))
    return min(ways, default=None)


@pytest.mark.parametrize("part", [1, 2, 3, 24])
def test_edits_are_the_cheapest_and_the_first_in_order(monkeypatch, part):
    """Small parts make short chats take the way of long ones, which are searched piece by piece."""
    monkeypatch.setattr(conversation_repair, "PART", part)
    rng = random.Random(part)
    for _ in range(1500):
        rows = [(rng.choice("suauaua?"), rng.choice("....bdt")) for _ in range(rng.randint(0, 9))]
        assert conversation_repair.cheapest_edits(rows) == cheapest(tuple(rows))


def test_odd_chats(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 5, "user", "Hi."), (2, 9, "user", "Hi."),
             (3, None, None, None), (4, 0, "robot", "Beep."), (4, 1, "assistant", "What?"), (None, 0, "user", "Lost."),
             (5, None, "system", "Be kind."), (5, 0, "user", "Why \t")]
    turns += [(6, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(1500)]
    schema = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame(turns, schema).withColumn("plan", F.lit("clash"))
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(table).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 0, 1, 0, 1, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 1, 1, "RK"),
        5: (0, 0, 0, 1, 0, 4, "DD"), 6: (0, 0, 0, 0, 0, 0, "K" * 1500)}
    assert [tuple(t) for t in got[4].repaired] == [("user", "Beep."), ("assistant", "What?")] and got[3].repaired == []
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def tree(nodes):
    """Root, and the siblings of every node on its way up, from left to right."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf] += [nodes[j] for j in run if j != k]
        below = [sum((below[k] for k in run), []) for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def test_proofs_lead_from_every_row_to_the_root(spark):
    """One source has most rows and more than one block; ids are null or repeated in places, and column names clash."""
    rng = random.Random(2)
    rows = [(None if k % 500 == 3 else k // 2, rng.choice(["hot", "hot", "hot", "é", "Z", None])) for k in range(2500)]
    rows = [(i, source, digest(str(k // 2))) for k, (i, source) in enumerate(rows)] + [(9, "single", digest("x"))]
    leaves = spark.createDataFrame([(*row, "clash", "clash") for row in rows],
                                   "doc_id long, source string, leaf string, root string, block string").repartition(7)
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    ordered = [sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in names]
    trees = [tree([r[2] for r in part]) for part in ordered]
    root, above = tree([subroot for subroot, _ in trees])
    want = sorted((str(row[0]), str(row[1]), row[2], subroot, root, digest(*path, *shared)) for part, (subroot, paths), shared
                  in zip(ordered, trees, above) for row, path in zip(part, paths))
    proved = merkle_manifest.manifest(leaves)
    assert proved.columns == ["doc_id", "source", "leaf", "block", "subroot", "root", "proof"]
    got = proved.select("doc_id", "source", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")),
                        merkle_manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:6]) for r in got) == want and {r[6] for r in got} == {root}


def test_manifests_of_few_rows(spark):
    one = spark.createDataFrame([(1, None, digest("a"))], "doc_id long, source string, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in merkle_manifest.manifest(one).collect()] == [(digest("a"), digest("a"), [])]
    assert merkle_manifest.manifest(one.limit(0)).count() == 0


def test_leaf_digests_tell_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (None, None)], "a long, b string")
    got = rows.select(merkle_manifest.leaf_digest(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [digest("1:12:é"), digest("--")]

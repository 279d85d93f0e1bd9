"""Near-duplicate groups of texts by SimHash fingerprints.

A fingerprint has one bit per bit position of the shingle hashes, set where
more than half of them have it set. Fingerprints that differ in few bits must
agree in some blocks, so equal fingerprints are collapsed, the others are
joined on combinations of blocks, and each candidate pair is verified by its
Hamming distance. A block shared by very many fingerprints is not paired up:
its members are sent to the bit patterns next to them, where all fingerprints
within reach of each other meet in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from socialframe.operators.components import component_of_nodes
from socialframe.operators.joins import spread
from socialframe.session import SavedTable

SHINGLE_SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for a null text or one without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), dtype="<u8", count=n)
    columns = hashes.view(np.uint8).reshape(n, 8)
    set_bits = np.concatenate([np.bincount(columns[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, the fingerprint as a signed long.

    ASCII letters are lower-cased; words are separated by spaces and the
    characters from tab to carriage return. A text with fewer words than a
    shingle has is one shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def _block_masks(max_bits: int) -> list[int]:
    """Masks of the block combinations of which close fingerprints share at least one.

    With ``max_bits + 2`` blocks, differing bits leave at least two blocks
    equal, so every pair of blocks is one key of about ``128 / (max_bits + 2)`` bits.
    """
    n = max_bits + 2
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(n)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _flips(radius: int) -> list[int]:
    return [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]


def links(distinct: DataFrame, max_bits: int = 2, block_limit: int = 64) -> DataFrame:
    """Edges ``(a, b)`` between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` has one row ``(fingerprint, node)`` per fingerprint. The edges
    connect exactly the nodes that all close pairs would connect. Blocks with up
    to ``block_limit`` members are paired up. The members of larger ones are sent
    to every pattern within half of ``max_bits`` bits: two fingerprints are close
    exactly if they meet at one, and only so many fit around a pattern. The
    limit changes the plan and never the result.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    masks = F.array(*(F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                      for k, m in enumerate(_block_masks(max_bits))))
    blocks = distinct.select("fingerprint", "node", F.explode(masks).alias("block")).select(
        "fingerprint", "node", "block.part", "block.key")
    sizes = (blocks.groupBy("part", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    shared = SavedTable(blocks.join(spread(sizes), ["part", "key"]), "simhash-blocks").df

    small = shared.where(F.col("members") <= block_limit)
    left, right = small.alias("l"), small.alias("r")
    pairs = (left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key"))
                       & (F.col("l.fingerprint") < F.col("r.fingerprint"))
                       & (_distance(F.col("l.fingerprint"), F.col("r.fingerprint")) <= max_bits))
             .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))

    crowded = shared.where(F.col("members") > block_limit).select("fingerprint", "node").distinct()
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = F.array(*(F.lit(_signed(m)) for m in _flips(far)))
    around = (crowded.select("fingerprint", "node", F.explode(flips).alias("flip"))
              .select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"),
                      (F.bit_count("flip") <= near).alias("near")))
    meeting = (around.groupBy("pattern")
               .agg(F.min(F.when(F.col("near"), F.col("node"))).alias("a"), F.collect_list("node").alias("nodes"))
               .where(F.col("a").isNotNull() & (F.size("nodes") > 1)))
    met = meeting.select("a", F.explode("nodes").alias("b")).where("a <> b")
    return pairs.union(met).distinct()


def duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. Texts without words
    have fingerprint zero and are linked like any other; rows with a null id
    are left out.
    """
    prints = SavedTable(fingerprints(docs, shingle_words, id_col, text_col).where("doc_id IS NOT NULL"),
                        "simhash-fingerprints").df
    distinct = SavedTable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct").df
    components = component_of_nodes(links(distinct, max_bits), "a", "b")
    groups = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(spread(groups), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group.

    Rows with a null id belong to no group and are kept. Of exactly repeated
    rows one is kept; rows that share an id and differ are kept or dropped together.
    """
    ids = (duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
           .groupBy(F.col("doc_id").alias(id_col))
           .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept"), F.count(F.lit(1)).alias("n")))
    # Only ids that need a decision are looked up. They are few, so Spark can send them to the
    # documents instead of shuffling all texts. Saved apart, so that it knows how few they are.
    special = SavedTable(ids.where("NOT kept OR n > 1"), "simhash-special-ids").df
    shared = SavedTable(special.where("kept").select(id_col), "simhash-shared-ids").df
    return (docs.where(F.col(id_col).isNotNull()).join(special.select(id_col), id_col, "left_anti")
            .unionByName(docs.join(shared, id_col, "left_semi").dropDuplicates())
            .unionByName(docs.where(F.col(id_col).isNull()).dropDuplicates()))

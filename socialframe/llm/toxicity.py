"""Toxicity scores from the most similar labelled texts.

Texts are compared by the cosine of their TF-IDF vectors over the words that
toxic examples use more than chance explains. The nearest examples are found
exactly in an inverted index whose postings are cut into blocks: the largest
weight of each word in a block bounds the similarity of everything in it, so
blocks are looked at from the highest bound down until none can hold a nearer
example. The neighbours vote, nearer ones with more weight, and stay in the
result as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from socialframe.llm.batches import text_slices
from socialframe.session import SavedTable

WORD = re.compile(r"[^\W_]+")
BLOCK = 128
NEIGHBOURS = "array<struct<doc_id: long, similarity: double, toxic: int>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class BlockMaxIndex:
    """Unit vectors of labelled examples, searched exactly for the nearest ones by cosine."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, vectors: list[dict[int, float]]):
        # Examples with the same main words lie together, which keeps the bounds of their blocks tight.
        order = sorted(range(len(ids)), key=lambda k: (sorted(vectors[k], key=lambda t: (-vectors[k][t], t)), ids[k]))
        self.ids, self.toxic = ids[order], toxic[order]
        self.n_blocks = -(-len(order) // BLOCK)
        places = np.repeat(np.arange(len(order)), [len(vectors[k]) for k in order])
        terms = np.array([t for k in order for t in vectors[k]], dtype=np.int64)
        weights = np.array([w for k in order for w in vectors[k].values()])
        by_term = np.argsort(terms, kind="stable")
        self.places, self.weights = places[by_term], weights[by_term]
        # Each run holds the postings of one word in one block.
        runs = terms[by_term] * max(1, self.n_blocks) + self.places // BLOCK
        keys, self.starts = np.unique(runs, return_index=True)
        self.stops = np.append(self.starts[1:], len(runs))
        self.blocks = keys % max(1, self.n_blocks)
        self.largest = np.maximum.reduceat(self.weights, self.starts) if len(runs) else self.weights
        words, firsts = np.unique(keys // max(1, self.n_blocks), return_index=True)
        self.runs_of = dict(zip(words.tolist(), zip(firsts.tolist(), [*firsts[1:].tolist(), len(keys)])))

    def nearest(self, vector: dict[int, float], k: int, own_id: int | None = None) -> list[tuple[int, float, int]]:
        """The ``k`` examples most similar to a unit vector as ``(id, similarity, toxic)``, ties to the smaller
        id; fewer if fewer share a word with it. Examples with ``own_id`` are left out."""
        known = [(weight, *self.runs_of[term]) for term, weight in sorted(vector.items()) if term in self.runs_of]
        bounds = np.zeros(self.n_blocks)
        for weight, first, stop in known:
            bounds[self.blocks[first:stop]] += weight * self.largest[first:stop]
        best: list[tuple[float, int, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(best) == k and round(bounds[block], 9) < -best[-1][0]):
                break
            start = block * BLOCK
            similar = np.zeros(BLOCK)
            for weight, first, stop in known:
                run = first + np.searchsorted(self.blocks[first:stop], block)
                if run < stop and self.blocks[run] == block:
                    part = slice(self.starts[run], self.stops[run])
                    similar[self.places[part] - start] += weight * self.weights[part]
            similar = similar.round(9)
            found = np.flatnonzero(similar > (-best[-1][0] - 1e-12 if len(best) == k else 0))
            best += [(-float(similar[p]), int(self.ids[start + p]), int(self.toxic[start + p])) for p in found
                     if self.ids[start + p] != own_id]
            best = sorted(best)[:k]
        return [(i, -s, toxic) for s, i, toxic in best]


def _surprise(hits: int, n: int, share: float) -> float:
    """Twice the log-likelihood ratio of ``hits`` in ``n`` against ``share``; 0 if there are no more than expected."""
    if hits <= n * share or share <= 0:
        return 0.0
    return 2 * (hits * log(hits / (n * share)) + (n - hits and (n - hits) * log((n - hits) / (n * (1 - share)))))


def telling_words(examples: DataFrame, chance: float = 0.01) -> list[str]:
    """Words that toxic texts use more often than chance explains, in alphabetical order.

    ``examples`` has the columns ``text`` and ``toxic``. A word is tested on the number
    of toxic and other texts that hold it, then again with texts counted once that have the
    same word behind its first use, so that copies of a text have one vote. In all tests
    together, ``chance`` words are expected to be taken wrongly.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {label: Counter() for label in (0, 1)}
            for text, toxic in zip(batch.column(0), batch.column(1)):
                counts[toxic.as_py()].update(set(words_of(text.as_py())))
            words = list(counts[0] | counts[1])
            yield pa.record_batch([pa.array(words, pa.string()), pa.array([counts[1][w] for w in words], pa.int64()),
                                   pa.array([counts[0][w] + counts[1][w] for w in words], pa.int64())], ["word", "hits", "n"])

    def select(counted: DataFrame, share: float, n_words: int) -> list[str]:
        least = 2 * log(max(n_words, 1) / chance)
        likely = counted.where((F.col("hits") > share * F.col("n")) & (F.col("n") >= 3))
        return sorted(r.word for r in likely.toLocalIterator() if _surprise(r.hits, r.n, share) > least)

    texts = examples.select("text", "toxic")
    counted = SavedTable(texts.mapInArrow(count, "word string, hits long, n long").groupBy("word").agg(
        F.sum("hits").alias("hits"), F.sum("n").alias("n")), "toxicity-words").df
    n_words = counted.count()
    share = examples.agg(F.avg("toxic")).first()[0] or 0.0
    candidates = set(select(counted, share, n_words))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = words_of(text.as_py())
                # Read backwards, so that the word behind the first use of each word stays.
                uses = {w: after for w, after in zip(reversed(words), ["", *reversed(words[1:])]) if w in candidates}
                pairs.update((w, after, toxic.as_py()) for w, after in uses.items())
            columns = list(zip(*pairs)) or [(), (), ()]
            yield pa.record_batch([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                   pa.array(columns[2], pa.int32())], ["word", "after", "toxic"])

    uses = texts.mapInArrow(follow, "word string, after string, toxic int").groupBy("word", "after").agg(
        F.min("toxic").alias("toxic"))
    return select(uses.groupBy("word").agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n")), share, n_words)


def _word_counts(docs: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id`` and the counts of the given words in each text, as parallel arrays ``terms`` and ``counts``."""
    terms = {w: k for k, w in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                found = [sorted(Counter(terms[w] for w in words_of(t.as_py()) if w in terms).items()) for t in part.column(1)]
                yield pa.record_batch([part.column(0), *(pa.array([[f[k] for f in row] for row in found], pa.list_(pa.int32()))
                                                         for k in (0, 1)), *part.columns[2:]], schema=None,
                                      names=["doc_id", "terms", "counts", *part.schema.names[2:]])

    extra = "".join(f", {c} int" for c in docs.columns[2:])
    return docs.mapInArrow(count, f"doc_id long, terms array<int>, counts array<int>{extra}")


def _vector(terms: list[int], counts: list[int], idf: dict[int, float]) -> dict[int, float]:
    weights = {t: (1 + log(n)) * idf[t] for t, n in zip(terms, counts)}
    norm = sum(w * w for w in weights.values()) ** 0.5
    return {t: w / norm for t, w in weights.items()} if norm else {}


def score_toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = 15, max_examples: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, neighbours)`` for every row of ``docs``, empty and null texts included.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1; null is ignored). At most
    ``max_examples`` labelled texts, drawn by a hash of their id, are learned from;
    word frequencies come from all texts. ``score``, from 0 to 1, is the share of
    toxic ones among the ``neighbours`` nearest examples, weighted by similarity, with
    one further vote for the share among examples that hold no telling word. The latter
    is also the score of texts without such words, and 0 if there are no examples.
    ``neighbours`` lists the voters, nearest first; a text never votes on itself.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    drawn = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples))
    examples = SavedTable(source.join(F.broadcast(drawn), "doc_id"), "toxicity-examples").df
    words = telling_words(examples)

    counted = SavedTable(_word_counts(source, words), "toxicity-counts").df
    n_texts = counted.count()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    idf = {r.term: log((1 + n_texts) / r.n) for r in holding.toLocalIterator()}

    learned = _word_counts(examples.select("doc_id", "text", "toxic"), words).toArrow().to_pydict()
    toxic, ids = np.array(learned["toxic"], dtype=np.int64), np.array(learned["doc_id"], dtype=np.int64)
    vectors = [_vector(t, n, idf) for t, n in zip(learned["terms"], learned["counts"])]
    silent = np.array([not v for v in vectors], dtype=bool)
    rest = float(toxic[silent].mean() if silent.any() else toxic.mean() if len(toxic) else 0.0)
    index = docs.sparkSession.sparkContext.broadcast(BlockMaxIndex(
        ids[~silent], toxic[~silent], [v for v in vectors if v]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, voters = [], []
            for own_id, terms, counts in zip(*(c.to_pylist() for c in batch.columns)):
                near = index.value.nearest(_vector(terms, counts, idf), neighbours, own_id) if terms else []
                votes = sum(s for _, s, _ in near)
                scores.append((sum(s * t for _, s, t in near) + rest) / (votes + 1))
                voters.append([{"doc_id": i, "similarity": s, "toxic": t} for i, s, t in near])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(voters, pa.list_(pa.struct(
                [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))],
                ["doc_id", "score", "neighbours"])

    return counted.mapInArrow(score, f"doc_id long, score double, neighbours {NEIGHBOURS}")

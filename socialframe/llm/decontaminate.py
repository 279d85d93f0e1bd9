"""Search for benchmark passages that leaked into documents, with small edits.

An item edited in a few characters keeps many of its q-grams, and keeps them
on nearly the same diagonal (position in the text minus position in the item).
So shared q-grams are counted in overlapping bands of diagonals; only bands
with as many as the edit budget must leave intact are aligned, and only the
cells of the band are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from socialframe.llm.batches import text_slices
from socialframe.session import SavedTable

SPREAD = np.uint32(0x9E3779B1)
# The most item characters that one pass over the documents searches for.
BLOCK_CHARS = 20_000_000
# Stands between texts; no character has this code.
BORDER = np.uint32(0xFFFFFFFF)
# More than any alignment within its budget costs.
FAR = 1 << 40
# Items of more characters are aligned one by one.
LONG_ITEM = 4000


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash of every run of q characters."""
    if len(codes) < q:
        return codes[:0]
    values, reach, factor = codes * SPREAD, 1, 0x85EBCA6B
    while 2 * reach <= q:
        values = values[:-reach] * np.uint32(factor) + values[reach:]
        reach, factor = 2 * reach, factor * factor & 0xFFFFFFFF
    rest = q - reach
    values = values[:-rest] * np.uint32(factor) + values[rest:] if rest else values
    return (values ^ (values >> np.uint32(15))) * SPREAD


def _equal_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """How many characters two texts have in common from their start."""
    n, at, step = min(len(a), len(b)), 0, 1024
    while at < n:
        differ = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


class GramIndex:
    """The places of all q-grams of some items, for one q."""

    def __init__(self, codes: dict[int, np.ndarray], q: int):
        self.q = q
        grams = [_grams(c, q) for c in codes.values()]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.array(list(codes), dtype=np.int64), [len(g) for g in grams])[order]
        self.offsets = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.shift = np.uint32(max(4, 32 - max(16, int(64 * len(hashes)).bit_length())))
        self.known = np.zeros(1 << (32 - int(self.shift)), dtype=bool)
        self.known[self.hashes >> self.shift] = True

    def shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and diagonal of every q-gram that the text has in common with one."""
        grams = _grams(text, self.q)
        at = np.flatnonzero(self.known[grams >> self.shift])
        left = np.searchsorted(self.hashes, grams[at], side="left")
        n = np.searchsorted(self.hashes, grams[at], side="right") - left
        found = np.repeat(left - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return self.items[found], np.repeat(at, n) - self.offsets[found]


class Items:
    """Benchmark items of any length, indexed by their q-grams."""

    def __init__(self, rows: list[tuple], q: int, edit_rate: float):
        kept = [(i, text) for i, text in ((i, normalise(text)) for i, text in rows) if text]
        self.ids = [i for i, _ in kept]
        self.lengths = np.array([len(t) for _, t in kept], dtype=np.int64)
        self.budgets = np.floor(np.round(self.lengths * edit_rate, 9)).astype(np.int64)
        # An edit destroys at most q grams. Short items get shorter grams, so that one is left after all edits.
        sizes = np.minimum(q, self.lengths // (self.budgets + 1))
        self.needed = self.lengths + 1 - sizes * (self.budgets + 1)
        codes = [_codes(t) for _, t in kept]
        self.codes = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.indexes = [GramIndex({int(k): codes[k] for k in np.flatnonzero(sizes == size)}, int(size))
                        for size in np.unique(sizes)]

    def bands(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and first diagonals of the bands that share enough q-grams with the text."""
        found = [index.shared(text) for index in self.indexes]
        items, diagonals = (np.concatenate(x) for x in zip(*found))
        # The diagonals of one match span at most the budget, so they fit in a band of twice that width.
        longest = int(self.lengths.max())
        bands = (diagonals + longest) // (self.budgets[items] + 1)
        keys, counts = np.unique(np.concatenate([items << 40 | bands, items << 40 | np.maximum(bands - 1, 0)]),
                                 return_counts=True)
        keys = keys[counts >= self.needed[keys >> 40]]
        items = keys >> 40
        return items, (keys & (1 << 40) - 1) * (self.budgets[items] + 1) - longest

    def align(self, text: np.ndarray, items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Least edits between each item and any stretch of the text that begins in its band and
        crosses no border, with the start and end of that stretch."""
        result = np.zeros((3, len(items)), dtype=np.int64)
        # Items of similar length are aligned together; very long ones alone, at a cost that follows their edits.
        classes = np.where(self.lengths[items] > LONG_ITEM, -1, np.ceil(np.log2(self.lengths[items])).astype(np.int64))
        for size in np.unique(classes):
            part = np.flatnonzero(classes == size)
            result[:, part] = (self._align_rows if size >= 0 else self._align_long)(text, items[part], first[part])
        return tuple(result)

    def _align_rows(self, text: np.ndarray, items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row by row through the items, all bands at once."""
        width = 2 * int(self.budgets[items].max() + 1)
        steps = np.arange(width)
        # A cell holds edits * width + start, so the least value also carries where its path began.
        cells = np.broadcast_to(steps, (len(items), width)).copy()
        padded = np.append(text, BORDER)
        done = np.zeros((len(items), width), dtype=np.int64)
        for i in range(int(self.lengths[items].max())):
            places = first[:, None] + i + steps
            inside = (places >= 0) & (places < len(text))
            chars = padded[np.where(inside, places, len(text))]
            price = np.where(chars == BORDER, FAR, width)
            skipped = np.pad(cells[:, 1:], ((0, 0), (0, 1)), constant_values=FAR) + width
            wanted = self.codes[self.firsts[items] + np.minimum(i, self.lengths[items] - 1)]
            cells = np.minimum(cells + np.where(chars == wanted[:, None], 0, price), skipped)
            added = np.cumsum(price, axis=1)
            cells = np.minimum.accumulate(cells - added, axis=1) + added
            ended = self.lengths[items] == i + 1
            done[ended] = cells[ended]
        best = done.argmin(axis=1)
        value = done[np.arange(len(items)), best]
        return value // width, first + value % width, first + self.lengths[items] + best

    def _align_long(self, text: np.ndarray, items: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Band by band, with few edits at first. Once an item is found in a text, its other bands there are not needed."""
        result = np.full((3, len(items)), FAR, dtype=np.int64)
        borders, ends = np.flatnonzero(text == BORDER), first + 2 * (self.budgets[items] + 1)
        row = lambda place: np.searchsorted(borders, np.clip(place, 0, len(text)))
        for item in np.unique(items):
            left, limit = np.flatnonzero(items == item), 16
            while len(left):
                for k in left:
                    result[:, k] = self._align_band(text, int(item), int(first[k]), limit)
                found = row(result[1, left[result[0, left] < FAR]])
                settled = (row(first[left]) == row(ends[left])) & np.isin(row(first[left]), found)
                left = left[(result[0, left] == FAR) & ~settled & (limit < self.budgets[item])]
                limit *= 4
        return result

    def _align_band(self, text: np.ndarray, item: int, first: int, limit: int) -> tuple[int, int, int]:
        """Edit by edit, up to ``limit``: how far into the item each diagonal of the band gets with so many edits."""
        length, budget = int(self.lengths[item]), int(self.budgets[item])
        wanted = np.append(self.codes[self.firsts[item]:self.firsts[item] + length], BORDER - np.uint32(1))
        padded = np.append(text, BORDER)
        begins = first + np.arange(2 * (budget + 1))
        reach, origin = np.zeros(len(begins), dtype=np.int64), np.arange(len(begins))

        def char(at: np.ndarray) -> np.ndarray:
            return padded[np.where((at >= 0) & (at < len(text)), at, len(text))]

        for edits in range(min(budget, limit) + 1):
            going = np.flatnonzero(reach >= 0)
            for _ in range(12):
                going = going[char(begins[going] + reach[going]) == wanted[reach[going]]]
                reach[going] += 1
            # What still matches after some characters is rarely chance and goes on for long.
            for k in going:
                reach[k] += _equal_prefix(padded[begins[k] + reach[k]:], wanted[reach[k]:])
            done = np.flatnonzero(reach == length)
            if len(done):
                best = done[origin[done].argmin()]
                return edits, first + int(origin[best]), int(begins[best]) + length
            # Replace a character, skip one of the text (next diagonal) or one of the item (previous diagonal).
            free = (reach >= 0) & (char(begins + reach) != BORDER)
            ways = np.full((3, len(reach)), -1, dtype=np.int64)
            ways[0, free] = reach[free] + 1
            ways[1, 1:] = np.where(free, reach, -1)[:-1]
            ways[2, :-1] = np.where(reach >= 0, reach + 1, -1)[1:]
            choice = ways.argmax(axis=0)
            reach = ways.max(axis=0)
            origin = origin[np.clip(np.arange(len(reach)) + np.array([0, -1, 1])[choice], 0, len(reach) - 1)]
        return FAR, first, first

    def matches(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """``(text, item, edits, first_word, last_word)``, the best match of each text and item."""
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        codes = _codes("\0".join(texts)).copy()
        codes[text_starts[1:-1] - 1] = BORDER
        if not self.ids:
            return []
        items, first = self.bands(codes)
        if not len(items):
            return []
        edits, starts, ends = self.align(codes, items, first)
        good = np.flatnonzero(edits <= self.budgets[items])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for k in good:
            row = int(np.searchsorted(text_starts, starts[k], side="right")) - 1
            begin, end = int(starts[k] - text_starts[row]), int(ends[k] - text_starts[row])
            key, value = (row, int(items[k])), (int(edits[k]), begin, end)
            best[key] = min(best.get(key, value), value)
        return [(row, item, edits, texts[row].count(" ", 0, begin + 1), texts[row].count(" ", 0, max(begin + 1, end - 1)))
                for (row, item), (edits, begin, end) in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, q: int = 8, edit_rate: float = 0.1, id_col: str = "doc_id",
               text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, item_id, edits, first_word, last_word)`` for every item found in a document.

    Case and white space are ignored. An item is found where some stretch of the
    text differs from the whole item in at most ``edit_rate`` of its characters;
    the best such stretch is reported by the numbers of its first and last word,
    from 0. Items may have any length; empty and null ones are not searched for, null
    texts match nothing, and repeated rows each give their own matches.
    A benchmark too large for one pass is searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    wanted = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where(
        "text IS NOT NULL")
    n_chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + n_chars // BLOCK_CHARS
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        "text IS NOT NULL")
    schema = "doc_id long, item_id long, edits int, first_word int, last_word int"
    found = None
    for block in range(n_blocks):
        rows = [tuple(r) for r in wanted.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()]
        shared = spark.sparkContext.broadcast(Items(rows, q, edit_rate))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for part in text_slices(batch, 1, 1_000_000):
                    hits = index.matches([normalise(t.as_py()) for t in part.column(1)])
                    if hits:
                        rows, items, *rest = zip(*hits)
                        yield pa.record_batch(
                            [part.column(0).take(pa.array(rows)), pa.array([index.ids[i] for i in items], pa.int64()),
                             *(pa.array(values, pa.int32()) for values in rest)],
                            ["doc_id", "item_id", "edits", "first_word", "last_word"])

        if rows:
            part = source.mapInArrow(search, schema)
            found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame([], schema)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns.

    Every row is judged by its own text, also where its id is null or shared.
    """
    key = F.xxhash64(docs[id_col], docs[text_col])
    leaks = find_leaks(docs.select(key.alias("doc_id"), F.col(text_col).alias("text")), benchmark, **options)
    keys = SavedTable(leaks.select("doc_id").distinct(), "benchmark-leaks").df
    return docs.join(keys, key == keys["doc_id"], "left_anti")

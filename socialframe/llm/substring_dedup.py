"""Removal of long passages that already occur in an earlier document.

A passage is a window of consecutive words. Comparing every window of a corpus
would shuffle many times its size, so a first pass counts windows in a
count-min sketch: each task counts its own part, the parts are summed, and the
result can only overestimate. A second pass ships just the windows that the
sketch reports as repeated and groups them exactly, so no repeat is lost. All
windows around the same stretch of words share one sketch entry, the smallest
hash among the half-length word runs inside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from socialframe.llm.batches import mix, text_slices

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Multiplier of the rolling hashes; an odd number can be inverted modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SKETCH_ROWS = 2
BITMAP_BITS = 32768


class RunHasher:
    """Hashes of all runs of a fixed number of words, from one hash per word."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.up = np.ones(n + 1, dtype=np.uint64)
        down = np.ones(n + 1, dtype=np.uint64)
        np.multiply.accumulate(np.full(n, BASE, dtype=np.uint64), out=self.up[1:])
        np.multiply.accumulate(np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64), out=down[1:])
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words * down[:-1], out=self.sums[1:])

    def runs(self, length: int) -> np.ndarray:
        starts = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:-length]) * self.up[:starts]) if starts > 0 else self.sums[:0]


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = span - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Windows:
    """All windows of the texts of a batch: row, first word, anchor and, on request, hashes."""

    def __init__(self, texts: pa.Array, length: int):
        words = [(t.as_py() or "").encode().split() for t in texts]
        counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for ws in words for w in ws),
                             dtype=np.uint64, count=int(counts.sum()))
        ends = np.repeat(np.cumsum(counts), counts)
        # Windows that would run into the next text are left out.
        self.starts = np.flatnonzero(np.arange(len(hashes)) + length <= ends)
        self.rows = np.repeat(np.arange(len(words)), counts)[self.starts]
        self.first_words = self.starts - (np.cumsum(counts) - counts)[self.rows]
        self.length, self.words = length, hashes
        self.anchors = np.zeros(0, dtype=np.uint64)
        if len(self.starts):
            half = max(1, length // 2)
            grams = RunHasher(hashes).runs(half)
            self.anchors = _sliding_minimum(grams, length - half + 1)[self.starts]

    def hashes(self) -> np.ndarray:
        return RunHasher(self.words).runs(self.length)[self.starts] if len(self.starts) else self.anchors


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    """Sketch cells of anchors in one row of the sketch; ``cells`` is a power of two."""
    return (mix(anchors + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64) + row * cells


def _sketch_cells(n_chars: int, most: int) -> int:
    """Cells per row: about ten per expected anchor, up to ``most``."""
    return min(most, 1 << max(16, int(n_chars // 8).bit_length()))


def repeated_cells(docs: DataFrame, length: int, cells: int) -> np.ndarray:
    """Bits of the sketch cells that count two windows or more, packed into bytes.

    ``docs`` has the columns ``doc_id``, ``text_key`` and ``text``. The bitmap has
    ``SKETCH_ROWS * cells`` bits whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2):
                found = Windows(part.column(2), length)
                # Neighbouring windows of a text mostly share their anchor; one count is enough.
                fresh = np.ones(len(found.anchors), dtype=bool)
                fresh[1:] = (found.anchors[1:] != found.anchors[:-1]) | (found.rows[1:] != found.rows[:-1])
                anchors = found.anchors[fresh]
                if len(anchors):
                    cell, n = np.unique(np.concatenate([_cells(anchors, r, cells) for r in range(SKETCH_ROWS)]),
                                        return_counts=True)
                    yield pa.record_batch([pa.array(cell), pa.array(n)], ["cell", "n"])

    counts = docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    position = F.col("cell") + 1
    packed = counts.groupBy(F.bitmap_bucket_number(position).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    bitmap = np.zeros(SKETCH_ROWS * cells // 8, dtype=np.uint8)
    for row in packed.toLocalIterator():
        start = (row.bucket - 1) * BITMAP_BITS // 8
        bitmap[start:start + BITMAP_BITS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap


def candidate_windows(docs: DataFrame, length: int, cells: int, bitmap) -> DataFrame:
    """Windows whose anchor the sketch reports as repeated: a 64-bit hash, the document and the first word."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for part in text_slices(batch, 2):
                found = Windows(part.column(2), length)
                keep = np.ones(len(found.anchors), dtype=bool)
                for row in range(SKETCH_ROWS):
                    cell = _cells(found.anchors, row, cells)
                    keep &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                if keep.any():
                    rows = pa.array(found.rows[keep])
                    yield pa.record_batch([
                        pa.array(found.hashes()[keep].view(np.int64)),
                        part.column(0).take(rows), part.column(1).take(rows),
                        pa.array(found.first_words[keep].astype(np.int32))],
                        ["hash", "doc_id", "text_key", "start"])

    return docs.mapInArrow(find, "hash long, doc_id long, text_key int, start int")


def cut_words(text: str, starts: np.ndarray, length: int) -> tuple[str, int]:
    """The text without the words of the windows that begin at ``starts``, and their number.

    Whatever separates the remaining words stays as it was.
    """
    data = text.encode()
    spans = [m.span() for m in WORD.finditer(data)]
    steps = np.zeros(len(spans) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    gone = np.cumsum(steps[:-1]) > 0
    begins = [s for s, _ in spans] + [len(data)]
    parts, edges = [data[:begins[0]]], np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    for first, stop in zip(edges[::2], edges[1::2]):
        parts.append(data[begins[first]:begins[stop]])
    kept = b"".join(parts)
    return (kept.rstrip() if gone[-1] else kept).decode(), int(gone.sum())


def _text_key(text_col: str) -> Column:
    """Tells apart rows that share an id but not their text."""
    return (F.crc32(F.col(text_col).cast("binary")) - (1 << 31)).cast("int").alias("text_key")


def remove_repeats(docs: DataFrame, window_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   most_cells: int = 1 << 29) -> DataFrame:
    """Every row of ``docs``, its text without repeated passages, plus ``n_words`` and ``n_removed``.

    A word goes when it lies in a window of ``window_words`` words whose word
    sequence also starts in a document with a smaller id. Windows are judged on
    the texts as they come in and compared by a 64-bit hash of their words. A null text has no words and stays null; a row
    with a null id keeps its text. Rows that share an id count as one document
    and keep what only they repeat. ``most_cells`` bounds the memory of the
    sketch; a smaller one ships more windows to the exact pass and changes no result.
    """
    spark: SparkSession = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         _text_key(text_col),
                         F.col(text_col).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    n_chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = _sketch_cells(n_chars, most_cells)
    bitmap = spark.sparkContext.broadcast(repeated_cells(source, window_words, cells))

    windows = candidate_windows(source, window_words, cells, bitmap)
    first = (windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
             .where("first_id < last_id").drop("last_id"))
    # Joined on a key of its own: the grouped rows are then shuffled anew, and only a join with both sides
    # fresh from a shuffle can split the windows of a passage that very many documents share.
    key = F.bitwise_not("hash").alias("key")
    repeats = (windows.select(key, "doc_id", "text_key", "start").join(first.select(key, "first_id"), "key")
               .where("doc_id > first_id")
               .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts")))

    names = docs.columns
    text_at = names.index(text_col)
    keyed = docs.select(*(F.col(f"`{n}`").alias(f"c{k}") for k, n in enumerate(names)),
                        F.col(id_col).cast("long").alias("doc_id"),
                        _text_key(text_col))
    joined = keyed.join(repeats, ["doc_id", "text_key"], "left").select(
        *(f"c{k}" for k in range(len(names))), "starts")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_at):
                texts, n_words, n_removed = [], [], []
                for text, starts in zip(part.column(text_at), part.column(len(names))):
                    text, removed = text.as_py(), 0
                    n_words.append(len(text.encode().split()) if text else 0)
                    if starts.is_valid:
                        text, removed = cut_words(text, starts.values.to_numpy(), window_words)
                    texts.append(text)
                    n_removed.append(removed)
                columns = part.columns[:-1]
                columns[text_at] = pa.array(texts, pa.string())
                yield pa.record_batch([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                      [*(f"c{k}" for k in range(len(names))), "n_words", "n_removed"])

    types = [f"c{k} {field.dataType.simpleString()}" for k, field in enumerate(docs.schema)]
    cleaned = joined.mapInArrow(clean, ", ".join([*types, "n_words long", "n_removed long"]))
    return cleaned.select(*(F.col(f"c{k}").alias(n) for k, n in enumerate(names)), "n_words", "n_removed")

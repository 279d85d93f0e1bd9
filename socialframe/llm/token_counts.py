"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A tokenizer needs memory in proportion to its input, so a long text is cut
into chunks that overlap. Both encodings of an overlap are compared by their
offsets, and the chunks are joined at a word start where both have a token
boundary and agree on the tokens of the next word. White space separates words
for the tokenizer, so nothing before such a place changes what follows it.
Where an overlap holds no such place, it is widened until one is found or the
text ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from socialframe.llm.batches import text_slices


class TokenCounter:
    """Counts tokens in one task and remembers the counts of words it has seen."""

    def __init__(self, tokenizer_json: str, chunk_chars: int, overlap_chars: int, most_words: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap, self.most_words = chunk_chars, overlap_chars, most_words
        self.known: dict[str, int] = {"": 0}

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of texts; short ones are counted by their distinct words."""
        if len(self.known) > self.most_words:
            self.known = {"": 0}
        words = [t.replace("\n", " ").split(" ") if len(t) <= self.chunk else None for t in texts]
        fresh = list({w for ws in words if ws for w in ws if w not in self.known})
        encoded = self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
        self.known.update(zip(fresh, map(len, encoded)))
        return [self.count_long(t) if ws is None else sum(map(self.known.__getitem__, ws))
                for t, ws in zip(texts, words)]

    def _encode(self, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and start offsets of the tokens of ``text[start:stop]``."""
        found = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
        return np.array(found.ids, dtype=np.int64), np.array([a for a, _ in found.offsets], dtype=np.int64) + start

    @staticmethod
    def _meeting_place(text: str, left: tuple, right: tuple, start: int, stop: int) -> int | None:
        """The first word start in ``text[start:stop]`` from which both encodings agree for a whole word."""
        for place in np.intersect1d(left[1], right[1]):
            if start < place < stop and text[place - 1] in " \n":
                ends = [e for e in (text.find(" ", place, stop), text.find("\n", place, stop)) if e >= 0]
                if not ends:
                    return None
                word = [ids[(at >= place) & (at < min(ends))] for ids, at in (left, right)]
                if np.array_equal(*word):
                    return int(place)
        return None

    def count_long(self, text: str) -> int:
        total, begin, start = 0, 0, 0
        stop = min(len(text), self.chunk)
        left = self._encode(text, start, stop)
        while stop < len(text):
            overlap = self.overlap
            while True:
                start = max(begin, stop - overlap)
                next_stop = min(len(text), start + self.chunk + overlap)
                right = self._encode(text, start, next_stop)
                place = self._meeting_place(text, left, right, start, stop)
                if place is not None:
                    total += int(((left[1] >= begin) & (left[1] < place)).sum())
                    begin = place
                    break
                if start == begin:
                    # The chunk holds no safe place at all, so it grows instead of being joined.
                    break
                overlap *= 2
            left, stop = right, next_stop
        return total + int((left[1] >= begin).sum())


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = 32_768, overlap_chars: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row.

    Tokens are those that the tokenizer gives for the whole text without begin,
    end or added special tokens; strings of special tokens inside a text are
    read as the tokenizer does by default. A null text counts as empty.
    ``chunk_chars`` bounds memory and does not change counts. The tokenizer must
    separate words at spaces and line ends.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value, chunk_chars, overlap_chars)
        for batch in batches:
            for part in text_slices(batch, 2):
                counts = counter.count(part.column(2).to_pylist())
                yield pa.record_batch([part.column(0), part.column(1), pa.array(counts, pa.int64())],
                                      ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                         text.alias("text"))
    counted = source.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""SentencePiece encoding and decoding with the byte-pair models of that library.

Texts are cut into words that no piece can span, and each distinct word is
segmented once. Words of equal length advance together: at every character,
hashes of the substrings that end there are looked up among the sorted piece
hashes, and the best admissible last piece is stored as a backpointer. For a
byte-pair model a piece is admissible after another one exactly if merging by
rank would leave the two side by side, which makes the path the one that
merging gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from socialframe.llm.batches import mix, text_slices

SPACE = "▁"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTE_PAIR, NORMAL, UNKNOWN, BYTE = 2, 1, 2, 6
NEVER = np.int64(1 << 40)
# Words of more characters than this are cut where no piece can join them, as in languages written without spaces.
LONG_WORD = 24


def merge_by_rank(text: str, ranks: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge characters in order of piece rank, leftmost first; also return the last merged pair."""
    parts, last = list(text), None
    while len(parts) > 1:
        rank, k = min((ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
        if rank == NEVER:
            break
        last = parts[k], parts[k + 1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return parts, last


class PieceModel:
    """Lookup tables of a model, small enough to send to every task."""

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != BYTE_PAIR or not model.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep the characters of a text are supported")
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.bytes_of = [b"" if p.type not in (NORMAL, BYTE, UNKNOWN) else
                         bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else
                         " ⁇ ".encode() if p.type == UNKNOWN else
                         p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for k, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[self.bytes_of[k][0]] = k
        normal = [(p.piece, k, p.score) for k, p in enumerate(model.pieces) if p.type == NORMAL]
        # Runs of spaces are merged last and tie with each other, so they are merged apart from the words.
        self.space_ids = {len(text): k for text, k, _ in normal if set(text) == {SPACE}}
        words = [x for x in normal if len(x[0]) == 1 or set(x[0]) != {SPACE}]
        if any(SPACE in text[1:] for text, _, _ in words):
            raise ValueError("pieces that hold a space after their first character are not supported")
        self.splits_lines = not any("\n" in text for text, _, _ in words)
        order = {text: rank for rank, (text, _, _) in enumerate(sorted(words, key=lambda x: (-x[2], x[1])))}

        n = len(model.pieces)
        self.unknown = n
        self.lengths = [len(p.piece) for p in model.pieces]
        self.born = np.full(n + 1, -1, dtype=np.int64)
        self.left, self.right = np.arange(n + 1), np.arange(n + 1)
        ids = {text: k for text, k, _ in words}
        merges, usable = {}, []
        for text, k, _ in words:
            parts, last = merge_by_rank(text, order)
            if len(parts) == 1:
                usable.append((text, k))
                if last:
                    self.left[k], self.right[k] = ids[last[0]], ids[last[1]]
                    self.born[k] = order[text]
                    merges[int(ids[last[0]]) * (n + 1) + int(ids[last[1]])] = order[text]
        self.merge_keys = np.array(sorted(merges), dtype=np.int64)
        self.merge_ranks = np.array([merges[k] for k in sorted(merges)], dtype=np.int64)
        self.longest = max(len(text) for text, _ in usable)
        hashes = np.array([self._hash(text) for text, _ in usable], dtype=np.uint64)
        by_hash = np.argsort(hashes)
        self.piece_hashes = hashes[by_hash]
        self.piece_ids = np.array([k for _, k in usable], dtype=np.int32)[by_hash]
        neighbours = {pair for text, _ in usable for pair in zip(text, text[1:])}
        self.neighbours = np.array(sorted(ord(a) << 32 | ord(b) for a, b in neighbours), dtype=np.int64)
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[(mix(self.piece_hashes) >> np.uint64(44))] = True

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for c in text:
            value = (value * int(FACTOR) + ord(c) + 1) & (1 << 64) - 1
        return value

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes, -1 where there is no such piece."""
        found = np.full(hashes.shape, -1, dtype=np.int32)
        maybe = np.nonzero(self.known[mix(hashes) >> np.uint64(44)])
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.piece_hashes, wanted), len(self.piece_hashes) - 1)
        found[maybe] = np.where(self.piece_hashes[at] == wanted, self.piece_ids[at], -1)
        return found

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves piece ``a`` followed by piece ``b`` as they are.

        The merges that built both are undone from the latest on. Where the two
        symbols at the border could have merged before either was used up, the
        pieces could not have formed.
        """
        result = np.ones(len(a), dtype=bool)
        rows = np.arange(len(a))
        used_a, used_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            keys = a * np.int64(self.unknown + 1) + b
            at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
            rank = np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER)
            crossed = (rank < used_a) & (rank <= used_b) & (rank < NEVER)
            result[rows[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~crossed & ((born_a >= 0) | (born_b >= 0))
            rows, a, b, used_a, used_b, born_a, born_b = (x[go] for x in (rows, a, b, used_a, used_b, born_a, born_b))
            undo_b = born_b >= born_a
            used_b, b = np.where(undo_b, born_b, used_b), np.where(undo_b, self.left[b], b)
            used_a, a = np.where(undo_b, used_a, born_a), np.where(undo_b, a, self.right[a])
        return result


@lru_cache(maxsize=4)
def load_model(path: str) -> PieceModel:
    """Read a model file on the machine that plans the job."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


class WordEncoder:
    """Encodes texts in one task, remembering the pieces of words it has seen.

    The memory is cleared when it holds ``most_words`` words; that costs time and changes no result.
    """

    def __init__(self, model: PieceModel, most_words: int = 500_000):
        self.model, self.most_words = model, most_words
        self.words = re.compile(r" *[^ \n]+|\n| +" if model.splits_lines else r" *[^ ]+| +")
        self.pair_keys = np.full(1 << 20, -1, dtype=np.int64)
        self.pair_apart = np.zeros(1 << 20, dtype=bool)
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts, self.counts, self.pool, self.size = [], [], [], 0

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``stay_apart`` with a table of recent answers."""
        keys = a * np.int64(self.model.unknown + 1) + b
        slots = (mix(keys.view(np.uint64)) >> np.uint64(44)).astype(np.int64)
        result = self.pair_apart[slots]
        missing = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(missing):
            fresh, back = np.unique(keys[missing], return_inverse=True)
            apart = self.model.stay_apart(*np.divmod(fresh, self.model.unknown + 1))
            result[missing] = apart[back]
            slots = (mix(fresh.view(np.uint64)) >> np.uint64(44)).astype(np.int64)
            # Of two keys in one slot the last one stays, for both tables alike.
            _, last = np.unique(slots[::-1], return_index=True)
            last = len(slots) - 1 - last
            self.pair_keys[slots[last]], self.pair_apart[slots[last]] = fresh[last], apart[last]
        return result

    def _segment(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last piece of every prefix, and its length, for words of one length given as a matrix of characters."""
        model, (n, length) = self.model, codes.shape
        pieces, hashes = [], np.zeros((n, length + 1), dtype=np.uint64)
        for size in range(1, min(model.longest, length) + 1):
            hashes = hashes[:, :length - size + 1] * FACTOR + codes[:, size - 1:]
            pieces.append(model.lookup(hashes))
        pieces[0][pieces[0] < 0] = model.unknown
        last = np.full((n, length + 1), -1, dtype=np.int64)
        sizes = np.zeros((n, length + 1), dtype=np.int32)
        for end in range(1, length + 1):
            reach = min(end, len(pieces))
            ending = np.stack([pieces[size - 1][:, end - size] for size in range(1, reach + 1)], axis=1).astype(np.int64)
            before = last[:, end - reach:end][:, ::-1]
            allowed = ending >= 0
            if end == reach:
                before[:, -1] = -1
            check = np.nonzero(allowed & (before >= 0))
            allowed &= (before >= 0) | (np.arange(1, reach + 1) == end)
            allowed[check] = self._apart(before[check], ending[check])
            best = (allowed * np.arange(1, reach + 1)).argmax(axis=1)
            last[:, end] = ending[np.arange(n), best]
            sizes[:, end] = best + 1
        return last, sizes

    def _spaces(self, n: int) -> list[int]:
        """Pieces of a run of spaces, which merges from the left."""
        known, parts = self.model.space_ids, [1]
        for _ in range(n - 1):
            if parts[-1] + 1 in known:
                parts[-1] += 1
                while len(parts) > 1 and parts[-2] + parts[-1] in known:
                    parts[-2:] = [parts[-2] + parts[-1]]
            else:
                parts.append(1)
        return [known[size] for size in parts]

    def _remember(self, words: list[str], counts: np.ndarray, ids: np.ndarray) -> None:
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        ends = np.cumsum(counts)
        self.starts.append(self.size + ends - counts)
        self.counts.append(counts)
        self.pool.append(ids)
        self.size += len(ids)

    def _learn(self, words: list[str]) -> None:
        groups: dict[int, list[str]] = {}
        for word in words:
            groups.setdefault(len(self._core(word)), []).append(word)
        for length, group in groups.items():
            step = max(1, 100_000 // max(1, length))
            for first in range(0, len(group), step):
                part = group[first:first + step]
                path = self._path([self._core(word) for word in part], length)
                plain = (path != self.model.unknown).all(axis=1) & (np.fromiter(map(len, part), np.int64) == length)
                used = path >= 0
                used[~plain] = False
                known = plain.tolist()
                self._remember([word for word, ok in zip(part, known) if ok], used.sum(axis=1)[plain],
                               path[used].astype(np.int32))
                finished = [(word, self._finish(word, row)) for word, row in
                            zip([word for word, ok in zip(part, known) if not ok], path[~plain].tolist())]
                self._remember([word for word, _ in finished],
                               np.fromiter((len(ids) for _, ids in finished), np.int64, count=len(finished)),
                               np.fromiter(chain.from_iterable(ids for _, ids in finished), np.int32))

    @staticmethod
    def _core(word: str) -> str:
        """The word with at most one leading space; nothing for a run of spaces."""
        if word[:2] != "  " and word != " ":
            return word
        body = word.lstrip(" ")
        return " " + body if body else ""

    def _path(self, words: list[str], length: int) -> np.ndarray:
        """Pieces of words of one length, a row per word, in order and after leading -1 cells."""
        text = "".join(words).replace(" ", SPACE)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        if not length:
            return np.zeros((len(words), 0), dtype=np.int64)
        # One more than the code, so that a leading character of code 0 changes the hash as well.
        last, sizes = self._segment(codes.reshape(len(words), length).astype(np.uint64) + np.uint64(1))
        rows, ends, steps = np.arange(len(words)), np.full(len(words), length), []
        while ends.any():
            steps.append(last[rows, ends])
            ends = ends - sizes[rows, ends]
        return np.stack(steps[::-1], axis=1)

    def _finish(self, word: str, path: list[int]) -> list[int]:
        """Pieces of a word whose path has unknown characters, or that has more than one leading space."""
        core = self._core(word)
        if not core:
            return self._spaces(len(word))
        ids, at = [], 0
        for piece in path:
            if piece == self.model.unknown:
                ids.extend(self.model.byte_ids[list(core[at].encode("utf-8", "replace"))].tolist())
                at += 1
            elif piece >= 0:
                ids.append(piece)
                at += self.model.lengths[piece]
        extra = len(word) - len(core)
        if extra:
            alone = ids[0] == self.model.space_ids[1]
            ids = self._spaces(extra + alone) + ids[alone:]
        return ids

    def _cut(self, word: str) -> list[str]:
        """A long word in parts: no piece reaches over two characters that are neighbours in none."""
        if len(word) <= LONG_WORD:
            return [word]
        codes = np.frombuffer(word.replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        pairs, known = codes[:-1] << 32 | codes[1:], self.model.neighbours
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        # Spaces merge with each other by rules of their own.
        apart = (known[at] != pairs) & ((codes[:-1] != ord(SPACE)) | (codes[1:] != ord(SPACE)))
        edges = [0, *(np.flatnonzero(apart) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(edges, edges[1:])]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of every text; a null text gives null."""
        if len(self.rows) > self.most_words:
            self._clear()
        words = [self.words.findall(self.model.prefix + t.replace(SPACE, " ")) if t else [] for t in texts]
        words = [row if max(map(len, row), default=0) <= LONG_WORD else [part for w in row for part in self._cut(w)]
                 for row in words]
        flat = list(chain.from_iterable(words))
        self._learn([w for w in dict.fromkeys(flat) if w not in self.rows])
        rows = np.fromiter(map(self.rows.__getitem__, flat), dtype=np.int64, count=len(flat))
        self.starts, self.counts, self.pool = ([np.concatenate(x)] if x else [np.zeros(0, np.int64)]
                                               for x in (self.starts, self.counts, self.pool))
        starts, counts, pool = self.starts[0], self.counts[0][rows], self.pool[0]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.repeat(starts[rows] - ends[:-1], counts) + np.arange(ends[-1])]
        offsets = ends[np.cumsum([0, *map(len, words)])].astype(np.int32)
        missing = pa.array([t is None for t in texts], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()), mask=missing)


def decode_ids(ids: list[int], model: PieceModel) -> str:
    """The text of piece ids; bytes that are not valid UTF-8 become replacement characters."""
    text = b"".join(map(model.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if model.prefix and text.startswith(" ") else text


def _field(df: DataFrame, column: str, kind: str) -> tuple[list[str], int, str]:
    names = [f"c{k}" for k in range(len(df.columns))]
    types = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, df.schema))
    return names, df.columns.index(column), f"{types}, result {kind}"


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of every whole text, as the model's own library gives them.

    No begin or end marks are added. An empty text gives an empty list and a
    null text null. A column already named ``ids_col`` is replaced.
    """
    docs = docs.drop(ids_col)
    shared = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    names, text_at, schema = _field(docs, text_col, "array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            for part in text_slices(batch, text_at):
                yield pa.record_batch([*part.columns, encoder.encode(part.column(text_at).to_pylist())],
                                      [*names, "result"])

    return _renamed(docs, names, ids_col, schema, run)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its piece ids in ``text_col``, replacing a column of that name."""
    encoded = encoded.drop(text_col)
    shared = encoded.sparkSession.sparkContext.broadcast(load_model(model_path))
    names, ids_at, schema = _field(encoded, ids_col, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = [decode_ids(x.values.to_numpy().tolist(), model) if x.is_valid else None
                         for x in part.column(ids_at)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*names, "result"])

    return _renamed(encoded, names, text_col, schema, run)


def _renamed(df: DataFrame, names: list[str], result: str, schema: str, run) -> DataFrame:
    packed = df.select(*(F.col(f"`{n}`").alias(a) for n, a in zip(df.columns, names)))
    return packed.mapInArrow(run, schema).select(
        *(F.col(a).alias(n) for n, a in zip(df.columns, names)), F.col("result").alias(result))

"""Token sequences written to binary shards in training order.

Documents are tokenized and packed into sequences of one length. A keyed
permutation, a Feistel network that is walked again while it leaves the range,
gives every sequence its own slot in a random training order without a table of
random numbers. Slots are cut into ranges, and each range becomes one file of
equally long records in slot order. An index stores at which step of the training
each file begins, so training reads files from start to end and can resume at any step.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from socialframe.llm.batches import open_folder, text_slices
from socialframe.session import SavedTable

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4
# Folder with the index beside the shards.
INDEX = "index"


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of sequence numbers under the permutation of ``range(size)`` that the key selects."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    value = index.astype(np.uint64)
    walking = np.ones(len(value), dtype=bool)
    while walking.any():
        left, right = value[walking] >> np.uint64(half), value[walking] & mask
        for step in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + step) & (1 << 64) - 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        value[walking] = left << np.uint64(half) | right
        walking = value >= size
    return value.astype(np.int64)


def _tokenizer(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pack(tokens: np.ndarray) -> bytes:
    """Two-byte ids, compressed with their low and high bytes apart."""
    return zstandard.ZstdCompressor(level=3).compress(tokens.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes())


def unpack(data: bytes) -> bytes:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return planes.reshape(2, -1).T.tobytes()


def pack_sequences(docs: DataFrame, ranks_path: str, length: int, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(part, number, first_doc, n_tokens, tokens)``: the documents of each input partition, an end mark
    after each, cut into sequences of ``length`` ids. The last one is filled up with end marks."""
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, number = _tokenizer(shared.value), TaskContext.get().partitionId(), 0
        rest, owners = np.zeros(0, dtype=np.uint16), np.zeros(0, dtype=np.int64)

        def cut(tokens: np.ndarray, owners: np.ndarray, used: int) -> pa.RecordBatch:
            n = len(tokens) // length
            counts = np.full(n, length)
            counts[-1] -= len(tokens) - used
            return pa.record_batch([
                pa.array(np.full(n, part), pa.int32()), pa.array(np.arange(number, number + n), pa.int64()),
                pa.array(owners[::length]), pa.array(counts, pa.int32()),
                pa.array([pack(row) for row in tokens.reshape(n, length)], pa.binary())],
                ["part", "number", "first_doc", "n_tokens", "tokens"])

        for batch in batches:
            for piece in text_slices(batch, 1):
                ids = [np.array([*tokenizer.encode_ordinary(t.as_py() or ""), end_id], dtype=np.uint16)
                       for t in piece.column(1)]
                rest = np.concatenate([rest, *ids])
                owners = np.concatenate([owners, np.repeat(piece.column(0).to_numpy(), [len(x) for x in ids])])
                full = len(rest) // length * length
                if full:
                    yield cut(rest[:full], owners[:full], full)
                    number += full // length
                    rest, owners = rest[full:], owners[full:]
        if len(rest):
            fill = length - len(rest)
            yield cut(np.pad(rest, (0, fill), constant_values=end_id), np.pad(owners, (0, fill)), len(rest))

    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "part int, number long, first_doc long, n_tokens int, tokens binary")


def write_shards(docs: DataFrame, folder: str, ranks_path: str, length: int = 2048, shard_sequences: int = 4096,
                 key: int = 1, end_id: int = 50256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards under ``folder`` and return ``(step, slot, shard, place, first_doc, n_tokens)`` of every sequence.

    Slots come from one range with room for every sequence that the documents
    could give, so none is counted beforehand and the tokens are stored just
    once, on their way to the shards. ``step`` counts the sequences in slot order
    from 0, which is the order of the shards by number, each from start to end;
    ``read_steps`` starts at any of them. A shard has about ``shard_sequences``
    records of ``2 * length`` bytes, little-endian two-byte ids, and the record
    at ``place`` begins at byte ``place * 2 * length``. A null text counts as
    empty. A retried task writes the same bytes under the same name.
    """
    text = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    n_bytes, n_docs = docs.agg(F.coalesce(F.sum(text), F.lit(0)), F.count(F.lit(1))).first()
    sequences = pack_sequences(docs, ranks_path, length, end_id, id_col, text_col)
    # A token takes one byte of text at least, which bounds the sequences of every input partition.
    room = (n_bytes + n_docs) // length + 1
    n_slots = room * max(1, sequences.rdd.getNumPartitions())
    # Text has about two and a half bytes a token; the estimate only sets how long a shard gets.
    n_shards = 1 + int(0.4 * n_bytes + n_docs) // (length * shard_sequences)
    width = -(-n_slots // n_shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permuted(batch.column(0).to_numpy() * np.int64(room) + batch.column(1).to_numpy(), n_slots, key)
            yield pa.record_batch([pa.array(slot // width), pa.array(slot), *batch.columns[2:]],
                                  ["shard", "slot", "first_doc", "n_tokens", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        files, target = open_folder(folder)
        files.create_dir(target, recursive=True)
        attempt, shard, place, out = TaskContext.get().taskAttemptId(), None, 0, None

        def finish() -> None:
            if out is not None:
                out.close()
                files.move(f"{target}/.{attempt}-{shard:06d}.bin", f"{target}/{shard:06d}.bin")

        for batch in batches:
            places = []
            for number, data in zip(batch.column(0).to_pylist(), batch.column(4)):
                if number != shard:
                    finish()
                    shard, place = number, 0
                    out = files.open_output_stream(f"{target}/.{attempt}-{shard:06d}.bin", compression=None)
                out.write(unpack(data.as_py()))
                places.append(place)
                place += 1
            yield pa.record_batch([batch.column(1), batch.column(0), pa.array(places, pa.int64()), *batch.columns[2:4]],
                                  ["slot", "shard", "place", "first_doc", "n_tokens"])
        finish()

    dealt = sequences.mapInArrow(deal, "shard long, slot long, first_doc long, n_tokens int, tokens binary")
    ordered = dealt.repartitionById(n_shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
    rows = SavedTable(ordered.mapInArrow(write, "slot long, shard long, place long, first_doc long, n_tokens int"),
                      "shard-records").df
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    index = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "first_step", F.coalesce(F.sum("records").over(before), F.lit(0)))
    index.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{INDEX}")
    starts = docs.sparkSession.read.schema("shard long, records long, first_step long").parquet(f"{folder}/{INDEX}")
    return rows.join(starts, "shard").select((F.col("first_step") + F.col("place")).alias("step"), "slot", "shard", "place",
                                             "first_doc", "n_tokens")


def read_steps(folder: str, first_step: int = 0, length: int = 2048) -> Iterator[np.ndarray]:
    """The sequences in training order from a step on. Whole records are read one after the other."""
    import pyarrow.dataset as ds

    files, target = open_folder(folder)
    index = ds.dataset(f"{target}/{INDEX}", filesystem=files, format="parquet").to_table().sort_by("first_step")
    starts = index["first_step"].to_numpy()
    at = max(0, int(np.searchsorted(starts, first_step, side="right")) - 1)
    for shard, start in zip(index["shard"].to_pylist()[at:], starts[at:]):
        with files.open_input_stream(f"{target}/{shard:06d}.bin", compression=None) as file:
            file.read(2 * length * max(0, first_step - int(start)))
            while record := file.read(2 * length):
                yield np.frombuffer(record, dtype="<u2")


def read_sequence(folder: str, shard: int, place: int, length: int = 2048) -> np.ndarray:
    """The ids of one sequence, read from its place in its shard."""
    files, target = open_folder(folder)
    with files.open_input_file(f"{target}/{shard:06d}.bin") as file:
        return np.frombuffer(file.read_at(2 * length, place * 2 * length), dtype="<u2")

"""Shared helpers of Python tasks: cutting Arrow batches of texts, mixing hashes, opening folders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batch: pa.RecordBatch, text_index: int, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``max_bytes``, so that what a
    task builds per text stays small however many rows Spark sends at once. A longer
    text comes alone and whole."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text_index)), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that every part of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def open_folder(path: str):
    """The file system and the path within it of a local path or a URI that Arrow knows."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)

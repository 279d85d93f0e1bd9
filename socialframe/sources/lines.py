"""Line tables: one row per line of a source file set.

Every text input is handled as a table of ``line_no BIGINT, value STRING``,
where ascending ``line_no`` is reading order. The datasets arrive either as
such a table in Parquet or as a folder of plain text part files (the output
of an earlier job, for example); ``read_lines`` accepts both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table from Parquet (``line_no``, ``value``) or from text files.

    Text lines are numbered by file name, then by position in the file, so that
    "last line wins" rules hold across part files. Numbers have gaps.
    """
    if _is_parquet(spark, path):
        return spark.read.parquet(path).select(
            F.col("line_no").cast("bigint").alias("line_no"), F.col("value").cast("string").alias("value"))
    return _number_text_lines(spark.read.text(path).select(F.input_file_name(), "_metadata.file_block_start", "value"))


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.endswith(".parquet"):
        return True
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return False
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def _number_text_lines(raw: DataFrame) -> DataFrame:
    """Number lines in one scan: the rank of the file, then the byte where the line's split starts plus its place there.

    A line takes a byte at least, so places never run into the next split. Spark has
    no row position for text files, hence the pass over Arrow batches.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = None, 0
        for batch in batches:
            files, starts = batch.column(0).dictionary_encode(), np.asarray(batch.column(1))
            keys = np.asarray(files.indices)
            edges = np.flatnonzero((keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1])) + 1
            places = np.arange(batch.num_rows, dtype=np.int64)
            for first, stop in zip([0, *edges], [*edges, batch.num_rows]):
                now = (batch.column(0)[first].as_py(), starts[first]) if first < stop else split
                seen = seen if now == split else 0
                split = now
                places[first:stop] += seen - first + starts[first:stop]
                seen += int(stop - first)
            yield pa.record_batch([batch.column(0), pa.array(places), batch.column(2)], ["file_path", "place", "value"])

    ranks = raw.sparkSession.createDataFrame(
        [(path, rank) for rank, path in enumerate(sorted(raw.inputFiles()))], "file_path string, rank long")
    placed = raw.mapInArrow(number, "file_path string, place long, value string")
    return placed.join(ranks, "file_path", "left").select(
        (F.col("rank") * F.lit(1 << 42) + F.col("place")).alias("line_no"), "value")

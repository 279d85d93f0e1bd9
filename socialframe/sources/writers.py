"""Text sinks for job results.

Results are written as plain text part files, one line per row. Lists are
joined with a separator; a NULL list element prints as ``null``. The save
mode decides what happens when the output folder exists: ``errorifexists``
fails, ``overwrite`` replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def _as_text(df: DataFrame, name: str, item_sep: str) -> Column:
    if isinstance(df.schema[name].dataType, ArrayType):
        return F.coalesce(F.array_join(F.col(name).cast("array<string>"), item_sep, "null"), F.lit(""))
    return F.coalesce(F.col(name).cast("string"), F.lit("null"))


def keyed_text_lines(df: DataFrame, keys: Sequence[str], value: str,
                     key_sep: str = ",", item_sep: str = ",") -> DataFrame:
    """One ``value`` column holding ``key<key_sep>key...<TAB>value`` per row."""
    key = F.concat_ws(key_sep, *[_as_text(df, k, item_sep) for k in keys])
    return df.select(F.concat(key, F.lit("\t"), _as_text(df, value, item_sep)).alias("value"))


def write_keyed_text(df: DataFrame, path: str, keys: Sequence[str], value: str,
                     key_sep: str = ",", item_sep: str = ",", mode: str = "errorifexists") -> None:
    """Save ``key<TAB>value`` lines with a compound key and a scalar or list value, each file in order of its key text."""
    lines = keyed_text_lines(df, keys, value, key_sep, item_sep)
    lines.sortWithinPartitions(F.substring_index("value", "\t", 1)).write.mode(mode).text(path)


def tsv_lines(df: DataFrame) -> DataFrame:
    """All columns joined by tabs, with no header or quoting."""
    return df.select(F.concat_ws("\t", *[_as_text(df, c, ",") for c in df.columns]).alias("value"))


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save all columns tab-separated."""
    tsv_lines(df).write.mode(mode).text(path)

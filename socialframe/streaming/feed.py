"""Streaming jobs over the friendship change feed.

The feed (``event_id, user_id, friend_id, action, event_time, ingest_time``)
may redeliver an event (same ``event_id``, identical row) and may deliver
events late and out of order. Every job here is a Structured Streaming query
with a checkpoint folder, so a stopped job restarts where it left off.

Results are stored tables with one row per key, which every micro-batch updates
(see ``sources.stored``). Jobs that count events first drop redelivered copies with
streaming deduplication on ``event_id`` (state kept in the state store). Jobs that
track the state of an edge keep, per edge, the greatest decision ``(event_time, is_remove)``: a
later event wins and at equal times a removal wins, so arrival order,
lateness and redelivery cannot change the outcome.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.functions.text import utc_day
from socialframe.operators.graph import common_friends
from socialframe.session import SavedTable
from socialframe.sources.events import FRIEND_EVENTS_SCHEMA
from socialframe.sources.stored import StoredTable
from socialframe.streaming.runs import run_available, run_updates

LATE_AFTER_MICROS = 3_600 * 1_000_000


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a folder, or of one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, FRIEND_EVENTS_SCHEMA, max_files_per_trigger)


def _decision() -> F.Column:
    return F.struct(F.col("event_time"), (F.col("action") == "remove").alias("is_remove"))


# Deduplicated event table

def dedup_events(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Append each event once to a Parquet event table (exactly once across restarts)."""
    query = (event_stream(spark, source).dropDuplicates(["event_id"])
             .writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_dedup_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(FRIEND_EVENTS_SCHEMA).parquet(table)


# Current edges

# Removed edges stay as rows, so that an event that arrives late cannot bring them back.
EDGES = StoredTable("user_id bigint, friend_id bigint, d struct<event_time: timestamp, is_remove: boolean>",
                    ("user_id", "friend_id"), {"d": "max"})


def edge_decisions(events: DataFrame) -> DataFrame:
    """Deciding event of every edge named in the events: ``user_id, friend_id, d``."""
    return events.groupBy("user_id", "friend_id").agg(F.max(_decision()).alias("d"))


def track_edges(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Keep the deciding event of every edge up to date."""
    run_updates(event_stream(spark, source), EDGES, edge_decisions, table, checkpoint)


def _present(edges: DataFrame) -> DataFrame:
    return edges.where(~F.col("d.is_remove"))


def read_current_edges(spark: SparkSession, table: str) -> DataFrame:
    """Edges whose deciding event is an add: ``user_id, friend_id, since``."""
    return _present(EDGES.read(spark, table)).select("user_id", "friend_id", F.col("d.event_time").alias("since"))


def lists_from_edges(edges: DataFrame) -> DataFrame:
    """Friend lists (``user_id, friends``) of the users that have a row; a null friend adds nothing."""
    return (edges.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("friends")))


# Adjacency table

def store_friend_lists(lists: DataFrame, table: str) -> None:
    """Start an adjacency table from a snapshot that is older than every event.

    Each list gives its edges and one row without a friend, which keeps its owner when the list empties.
    """
    friends = F.explode(F.array_append("friends", F.lit(None).cast("bigint")))
    older = F.struct(F.lit(None).cast("timestamp").alias("event_time"), F.lit(False).alias("is_remove"))
    EDGES.upsert(lists.select("user_id", friends.alias("friend_id"), older.alias("d")), table)


def apply_events(events: DataFrame, table: str) -> None:
    """Merge change events into an adjacency table. Applying the same events again changes nothing."""
    EDGES.upsert(edge_decisions(events), table)
    EDGES.compact(events.sparkSession, table)


def read_friend_table(spark: SparkSession, table: str) -> DataFrame:
    """The friend lists of an adjacency table: ``user_id, friends``, ``[]`` for owners of an emptied list."""
    return lists_from_edges(_present(EDGES.read(spark, table)))


# Common-friend counts

# The count is null once the two no longer list each other.
PAIR_COUNTS = StoredTable("user_a bigint, user_b bigint, latest struct<batch: bigint, n_mutual: bigint>",
                          ("user_a", "user_b"), {"latest": "max"})


def _changed_edges(before: DataFrame, decisions: DataFrame) -> DataFrame:
    """Edges that a batch adds or removes: ``user_id, friend_id, is_remove``."""
    known = before.select("user_id", "friend_id", F.col("d").alias("known"))
    latest = decisions.join(known, ["user_id", "friend_id"], "left").select(
        "user_id", "friend_id", F.greatest("known", "d").alias("d"),
        F.coalesce(~F.col("known.is_remove"), F.lit(False)).alias("was_present"))
    return latest.where(F.col("d.is_remove") == F.col("was_present")).select(
        "user_id", "friend_id", F.col("d.is_remove").alias("is_remove"))


def _recount(edges: DataFrame, changed: DataFrame) -> DataFrame:
    """Counts of the reciprocal pairs in which a list changed, null for pairs that a removal ended."""
    ordered = (F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b"))
    users = changed.select("user_id").distinct()
    returned = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    pairs = (edges.where("user_id <> friend_id").join(users, "user_id", "left_semi")
             .join(returned, ["user_id", "friend_id"], "left_semi").select(*ordered).distinct())
    named = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).distinct()
    lists = lists_from_edges(edges.join(named, "user_id", "left_semi"))
    counts = common_friends(pairs, lists).groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n"))
    ended = changed.where("is_remove AND user_id <> friend_id").select(*ordered).distinct()
    return (pairs.join(counts, ["user_a", "user_b"], "left")
            .select("user_a", "user_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_mutual"))
            .unionByName(ended.join(pairs, ["user_a", "user_b"], "left_anti")
                         .withColumn("n_mutual", F.lit(None).cast("bigint"))))


def track_mutual_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep the common-friend counts of reciprocal pairs up to date.

    A batch recounts only pairs in which a user's list changed. ``table`` holds
    the edges and the counts. A replayed batch compares with the edges as they
    were before it, so it writes the same counts again.
    """
    edges, counts = f"{table}/edges", f"{table}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        EDGES.upsert(edge_decisions(batch), edges, batch_id)
        before = EDGES.read(spark, edges, up_to=batch_id - 1)
        decisions = spark.read.schema(EDGES.schema).parquet(f"{edges}/batch-{batch_id:012d}")
        changed = SavedTable(_changed_edges(before, decisions), "changed-edges")
        present = _present(EDGES.read(spark, edges, up_to=batch_id)).select("user_id", "friend_id")
        latest = F.struct(F.lit(batch_id).cast("bigint").alias("batch"), "n_mutual").alias("latest")
        PAIR_COUNTS.upsert(_recount(present, changed.df).select("user_a", "user_b", latest), counts, batch_id)
        changed.remove()
        EDGES.compact(spark, edges)
        PAIR_COUNTS.compact(spark, counts)

    run_available(event_stream(spark, source, max_files_per_trigger), handle, checkpoint)


def read_mutual_counts(spark: SparkSession, table: str) -> DataFrame:
    """Common-friend counts of reciprocal pairs over the current edges: ``user_a, user_b, n_mutual``."""
    return (PAIR_COUNTS.read(spark, f"{table}/counts").where("latest.n_mutual IS NOT NULL")
            .select("user_a", "user_b", "latest.n_mutual"))


# Counters over deduplicated events

DAILY_CHANGES = StoredTable("day date, n_add bigint, n_remove bigint", ("day",), {"n_add": "sum", "n_remove": "sum"})
LATE_EVENTS = StoredTable("day date, n_late bigint, max_delay_seconds bigint", ("day",),
                          {"n_late": "sum", "max_delay_seconds": "max"})
USER_CHANGES = StoredTable("user_id bigint, n_add bigint, n_remove bigint, last_change timestamp", ("user_id",),
                           {"n_add": "sum", "n_remove": "sum", "last_change": "max"})


def _count_action(action: str) -> F.Column:
    return F.count(F.when(F.col("action") == action, F.lit(1))).cast("bigint")


def _run_deduplicated(spark: SparkSession, source: str, checkpoint: str, table: str, stored: StoredTable,
                      partial) -> None:
    run_updates(event_stream(spark, source).dropDuplicates(["event_id"]), stored, partial, table, checkpoint)


def count_daily_changes(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Per UTC day of event time, adds and removes; late events count in their own day."""
    _run_deduplicated(spark, source, checkpoint, table, DAILY_CHANGES, lambda b: b.groupBy(utc_day("event_time").alias("day"))
                      .agg(_count_action("add").alias("n_add"), _count_action("remove").alias("n_remove")))


def read_daily_changes(spark: SparkSession, table: str) -> DataFrame:
    return DAILY_CHANGES.read(spark, table)


def _delay_micros() -> F.Column:
    return F.unix_micros("ingest_time") - F.unix_micros("event_time")


def count_late_events(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Per UTC day, events ingested more than an hour after they happened and the worst delay."""
    def partial(b: DataFrame) -> DataFrame:
        late = b.select(utc_day("event_time").alias("day"), _delay_micros().alias("us")).where(
            F.col("us") > LATE_AFTER_MICROS)
        return late.groupBy("day").agg(F.count(F.lit(1)).alias("n_late"),
                                       F.floor(F.max("us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))

    _run_deduplicated(spark, source, checkpoint, table, LATE_EVENTS, partial)


def read_late_events(spark: SparkSession, table: str) -> DataFrame:
    return LATE_EVENTS.read(spark, table)


def count_user_changes(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Per user, adds, removes and the time of the latest change."""
    _run_deduplicated(spark, source, checkpoint, table, USER_CHANGES, lambda b: b.groupBy("user_id").agg(
        _count_action("add").alias("n_add"), _count_action("remove").alias("n_remove"),
        F.max("event_time").alias("last_change")))


def read_user_changes(spark: SparkSession, table: str) -> DataFrame:
    return USER_CHANGES.read(spark, table)


# Watermarked hourly adds

def count_hourly_adds(spark: SparkSession, source: str, table: str, checkpoint: str,
                      lateness: str = "1 hour") -> None:
    """Adds per event-time hour, each hour written once when the watermark passes it.

    Events later than ``lateness`` behind the newest event seen are dropped;
    copies of an event within that bound count once.
    """
    adds = (event_stream(spark, source).withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["event_id"]).where(F.col("action") == "add"))
    counts = (adds.groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_add"))
              .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "n_add"))
    query = (counts.writeStream.outputMode("append").format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_hourly_adds(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("hour_start timestamp, hour_end timestamp, n_add bigint").parquet(table)

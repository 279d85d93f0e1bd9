"""Friendship graph operators over typed friend lists (``user_id, friends``).

The graph is directed, as listed: a friendship is returned only when both
users list each other. Lists are sets of ids; a self-loop stays in the list.

Work is expressed on edge rows, never by shipping a popular user's list around.
Common friends of a requested pair are found by expanding the list of the user
with fewer friends and probing the other user's edges, so the cost of a pair is
the smaller degree. For all pairs at once, short arrays of linked users are
intersected instead (``_shared_friends``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from socialframe.operators.joins import one_row, spread
from socialframe.sources.pairs import canonical_requested_pairs


def friend_edges(lists: DataFrame) -> DataFrame:
    """One directed edge ``src, dst`` per listed friend; self-loops give ``(u, u)``."""
    return lists.select(F.col("user_id").alias("src"), F.explode("friends").alias("dst"))


def _edges_with_degree(lists: DataFrame) -> DataFrame:
    return lists.select(F.col("user_id").alias("src"), F.size("friends").alias("src_degree"),
                        F.explode("friends").alias("dst"))


def _pair_directions(lists: DataFrame) -> DataFrame:
    """Unordered pairs joined by an edge: ``user_a < user_b, n_dir, deg_a, deg_b``.

    ``deg_a``/``deg_b`` are the list sizes, known here only for a user whose
    edge to the other exists (so always for reciprocal pairs).
    """
    e = _edges_with_degree(lists).where(F.col("src") != F.col("dst"))
    return (e.groupBy(F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b"))
            .agg(F.count(F.lit(1)).alias("n_dir"),
                 F.max(F.when(F.col("src") < F.col("dst"), F.col("src_degree"))).alias("deg_a"),
                 F.max(F.when(F.col("src") > F.col("dst"), F.col("src_degree"))).alias("deg_b")))


def canonical_friend_pairs(lists: DataFrame) -> DataFrame:
    """Every unordered pair joined by an edge either way: ``user_a < user_b, reciprocal``."""
    return _pair_directions(lists).select("user_a", "user_b", (F.col("n_dir") == 2).alias("reciprocal"))


def reciprocal_pairs(lists: DataFrame) -> DataFrame:
    """Pairs ``user_a < user_b`` who list each other."""
    return _pair_directions(lists).where(F.col("n_dir") == 2).select("user_a", "user_b")


def _attach_degrees(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    deg = lists.select(F.col("user_id"), F.size("friends").alias("d"))
    return (pairs
            .join(deg.select(F.col("user_id").alias("user_a"), F.col("d").alias("deg_a")), "user_a", "left")
            .join(deg.select(F.col("user_id").alias("user_b"), F.col("d").alias("deg_b")), "user_b", "left")
            .select("user_a", "user_b", F.coalesce("deg_a", F.lit(0)).alias("deg_a"),
                    F.coalesce("deg_b", F.lit(0)).alias("deg_b")))


def _common_from_degrees(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """``(user_a, user_b, deg_a, deg_b)`` → ``(user_a, user_b, friend_id)`` for ids both list."""
    a_expands = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("user_a") <= F.col("user_b")))
    probes = pairs.select(
        "user_a", "user_b",
        F.when(a_expands, F.col("user_a")).otherwise(F.col("user_b")).alias("expand"),
        F.when(a_expands, F.col("user_b")).otherwise(F.col("user_a")).alias("probe"))
    edges = _edges_with_degree(lists)
    candidates = (probes.join(edges.select(F.col("src").alias("expand"), F.col("dst").alias("friend_id")), "expand")
                  .select("user_a", "user_b", "probe", "friend_id"))
    probe_edges = edges.select(F.col("src").alias("probe"), F.col("dst").alias("friend_id"))
    return (candidates.join(probe_edges, ["probe", "friend_id"], "left_semi")
            .select("user_a", "user_b", "friend_id"))


def common_friends(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """For distinct pairs ``user_a, user_b`` (any order), one row per id in both users' lists."""
    return _common_from_degrees(_attach_degrees(pairs, lists), lists)


def _linked_users(lists: DataFrame) -> DataFrame:
    """Every pair joined by an edge once, as ``low, high`` with what is known of both users.

    ``low`` is the user with fewer edges, ties by id, so even a very popular user is
    ``low`` of few pairs. Columns: ``low_lists``/``high_lists`` (who lists the other),
    and structs ``low``/``high`` of ``edges, id, listed`` (list size) and ``loop`` (lists themself).
    """
    edges = friend_edges(lists)
    ways = (edges.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .agg(F.bool_or(F.col("src") < F.col("dst")).alias("a_lists"), F.bool_or(F.col("src") > F.col("dst")).alias("b_lists")))
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("listed")),
                             F.struct(F.col("dst").alias("id"), F.lit(0).alias("listed"))))
    users = (edges.select(ends.alias("end"), (F.col("src") == F.col("dst")).alias("loop")).groupBy("end.id")
             .agg(F.count(F.lit(1)).alias("edges"), F.sum("end.listed").alias("listed"), F.max("loop").alias("loop")))
    known = lambda side: spread(users.select(F.col("id").alias(side), F.struct("edges", "id", "listed", "loop").alias(f"user_{side}")))
    a_low = F.col("user_a") < F.col("user_b")
    pick = lambda first, second, name: F.when(a_low, F.col(first)).otherwise(F.col(second)).alias(name)
    return ways.join(known("a"), "a").join(known("b"), "b").select(
        pick("user_a", "user_b", "low"), pick("user_b", "user_a", "high"),
        pick("a_lists", "b_lists", "low_lists"), pick("b_lists", "a_lists", "high_lists"))


def _shared_friends(lists: DataFrame) -> DataFrame:
    """Ids that both users of a linked pair list, in parts: ``user_a < user_b, returned, listed, friends``.

    Every pair has one part with its ``returned`` flag and the sum of both list sizes as
    ``listed``; further parts have nulls there. Only pairs who list each other share friends.

    Three users who are all linked are found once, from the one with the fewest edges: its
    linked users with more edges than itself go, as one array, to each of them and are
    intersected with theirs. These arrays stay short however popular a user is, and no
    row is made for ids that are not shared.
    """
    up = (_linked_users(lists).groupBy("low.id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("high.edges").alias("edges"), F.col("high.id").alias("id"), "low_lists", "high_lists",
        (F.col("low.listed") + F.col("high.listed")).alias("listed"),
        F.col("low.loop").alias("low_loop"), F.col("high.loop").alias("high_loop")))).alias("up")))
    ids = lambda where: F.transform(F.filter("rest", where), lambda u: u["id"])
    both = ids(lambda u: u["low_lists"] & u["high_lists"]).alias("both")
    listed_only = ids(lambda u: ~u["high_lists"]).alias("listed_only")
    listing_only = ids(lambda u: ~u["low_lists"]).alias("listing_only")
    sent = (up.select("id", F.posexplode("up").alias("place", "to"), "up")
            .select(F.col("id").alias("low"), F.col("to.id").alias("high"), "to",
                    F.slice("up", F.col("place") + 2, F.size("up")).alias("rest"))
            .select("low", "high", "to", both, listed_only, listing_only))
    own = up.select(F.col("id").alias("high"), F.col("up").alias("rest")).select(
        "high", both.alias("own_both"), listed_only.alias("own_listed"), listing_only.alias("own_listing"))
    met = sent.join(spread(own), "high", "left")
    shared = lambda mine, theirs: F.coalesce(F.array_intersect(mine, theirs), _empty_ids())
    returned = F.col("to.low_lists") & F.col("to.high_lists")
    selves = F.filter(F.array(F.when(F.col("to.low_loop"), F.col("low")), F.when(F.col("to.high_loop"), F.col("high"))),
                      lambda u: u.isNotNull())
    direct = F.when(returned, F.concat(selves, shared(F.concat("both", "listed_only"), F.concat("own_both", "own_listed"))))
    # The third user may also share one of the two with the other.
    of_low = F.when(F.col("to.low_lists"), shared(F.col("both"), F.concat("own_both", "own_listing")))
    of_high = F.when(F.col("to.high_lists"), shared(F.concat("both", "listing_only"), F.col("own_both")))
    part = lambda one, other, friends, known: F.struct(
        F.least(one, other).alias("user_a"), F.greatest(one, other).alias("user_b"),
        (returned if known else F.lit(None).cast("boolean")).alias("returned"),
        (F.col("to.listed") if known else F.lit(None).cast("bigint")).alias("listed"), friends.alias("friends"))
    low, high = F.col("low"), F.col("high")
    parts = F.concat(
        F.array(part(low, high, F.coalesce(direct, _empty_ids()), True)),
        F.transform(F.coalesce(of_low, _empty_ids()), lambda third: part(low, third, F.array(high), False)),
        F.transform(F.coalesce(of_high, _empty_ids()), lambda third: part(high, third, F.array(low), False)))
    return met.select(F.explode(parts).alias("part")).select("part.*")


def _counted_friends(lists: DataFrame) -> DataFrame:
    """Every reciprocal pair with ``n_mutual`` and ``listed``, the sum of both list sizes."""
    return (_shared_friends(lists).groupBy("user_a", "user_b")
            .agg(F.max("returned").alias("returned"), F.max("listed").alias("listed"),
                 F.sum(F.size("friends")).alias("n_mutual")).where("returned"))


def mutual_friend_counts(lists: DataFrame) -> DataFrame:
    """Common-friend counts of every reciprocal pair: ``user_a < user_b, n_mutual``; zeros kept."""
    return _counted_friends(lists).select("user_a", "user_b", "n_mutual")


def friend_similarity(lists: DataFrame) -> DataFrame:
    """Jaccard index of the lists of every reciprocal pair: ``user_a < user_b, similarity``."""
    return _counted_friends(lists).select(
        "user_a", "user_b", (F.col("n_mutual") / (F.col("listed") - F.col("n_mutual"))).alias("similarity"))


def max_mutual_pairs(pair_counts: DataFrame) -> DataFrame:
    """All pairs whose ``n_mutual`` equals the highest count; no rows for an empty input."""
    top = one_row(pair_counts.agg(F.max("n_mutual").alias("n_mutual")))
    return pair_counts.join(top, "n_mutual", "left_semi").select("user_a", "user_b", "n_mutual")


def _sorted_lists(common: DataFrame) -> DataFrame:
    return (common.groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("mutual")))


def lists_of_requested(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """The lists of users named in requests. The semi-join moves below the step that merges a
    user's lines, so the rest of the graph is dropped before any shuffle."""
    users = requests.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).where("user_id IS NOT NULL").distinct()
    return lists.join(users, "user_id", "left_semi")


def _edge_flags(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Pairs with ``a_lists_b`` and ``b_lists_a`` flags."""
    e = friend_edges(lists)
    ab = e.select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"), F.lit(True).alias("a_lists_b"))
    ba = e.select(F.col("dst").alias("user_a"), F.col("src").alias("user_b"), F.lit(True).alias("b_lists_a"))
    return (pairs.join(ab, ["user_a", "user_b"], "left").join(ba, ["user_a", "user_b"], "left")
            .select("user_a", "user_b", F.coalesce("a_lists_b", F.lit(False)).alias("a_lists_b"),
                    F.coalesce("b_lists_a", F.lit(False)).alias("b_lists_a")))


def _empty_ids():
    return F.array().cast("array<bigint>")


def mutual_friends(lists: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Common friends of requested pairs joined by an edge: ``user_a, user_b, mutual``.

    Pairs are put smaller id first and repeats collapse. Only pairs where one
    user lists the other get a row; ``mutual`` is the ascending list of ids
    both list when each lists the other, else ``[]``. A pair naming one user
    twice gets ``[]`` when that user lists themself. ``requests=None`` means
    every pair joined by an edge.
    """
    if requests is None:
        return mutual_friends_all_edges(lists)
    lists = lists_of_requested(lists, requests)
    flagged = _edge_flags(canonical_requested_pairs(requests), lists).where(
        F.col("a_lists_b") | F.col("b_lists_a"))
    both = flagged.where(F.col("a_lists_b") & F.col("b_lists_a") & (F.col("user_a") != F.col("user_b")))
    lists_of_pairs = _sorted_lists(common_friends(both.select("user_a", "user_b"), lists))
    return (flagged.join(lists_of_pairs, ["user_a", "user_b"], "left")
            .select("user_a", "user_b",
                    F.when((F.col("user_a") != F.col("user_b")) & F.col("a_lists_b") & F.col("b_lists_a"),
                           F.coalesce("mutual", _empty_ids())).otherwise(_empty_ids()).alias("mutual")))


def mutual_friends_all_edges(lists: DataFrame) -> DataFrame:
    """Common friends of every pair ``user_a < user_b`` joined by an edge; ``[]`` for one-way pairs."""
    return (_shared_friends(lists).groupBy("user_a", "user_b")
            .agg(F.array_sort(F.flatten(F.collect_list("friends"))).alias("mutual")))


def pair_list_sizes(pair_lists: DataFrame) -> DataFrame:
    """Size of every non-empty list: ``user_a, user_b, n_mutual``."""
    return (pair_lists.select("user_a", "user_b", F.size("mutual").cast("bigint").alias("n_mutual"))
            .where(F.col("n_mutual") > 0))


def top_mutual_pair(pair_lists: DataFrame) -> DataFrame:
    """The one pair with the longest non-empty list, ties to the smallest ``(user_a, user_b)``."""
    return (pair_list_sizes(pair_lists)
            .orderBy(F.desc("n_mutual"), F.asc("user_a"), F.asc("user_b")).limit(1))


def connected_pairs(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested pairs (smaller id first) joined by an edge: ``user_a, user_b, edges`` (1 or 2)."""
    flagged = _edge_flags(canonical_requested_pairs(requests), lists_of_requested(lists, requests))
    edges = (F.when(F.col("user_a") == F.col("user_b"), F.col("a_lists_b").cast("int"))
             .otherwise(F.col("a_lists_b").cast("int") + F.col("b_lists_a").cast("int")))
    return flagged.select("user_a", "user_b", edges.alias("edges")).where(F.col("edges") > 0)


def pair_friend_lists(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Both users' lists for every distinct requested pair, in the order requested."""
    from socialframe.sources.pairs import requested_pairs

    pairs, lists = requested_pairs(requests), lists_of_requested(lists, requests)
    la = lists.select(F.col("user_id").alias("user_a"), F.col("friends").alias("friends_a"))
    lb = lists.select(F.col("user_id").alias("user_b"), F.col("friends").alias("friends_b"))
    return (pairs.join(la, "user_a", "left").join(lb, "user_b", "left")
            .select("user_a", "user_b", F.coalesce("friends_a", _empty_ids()).alias("friends_a"),
                    F.coalesce("friends_b", _empty_ids()).alias("friends_b")))


def pair_request_status(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with ``status`` (invalid, mutual, one_way, none) and ``n_common``."""
    valid = (requests.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull()
                            & (F.col("user_a") != F.col("user_b"))))
    pairs, lists = canonical_requested_pairs(valid), lists_of_requested(lists, requests)
    common = (common_friends(pairs, lists).groupBy("user_a", "user_b")
              .agg(F.count(F.lit(1)).alias("n")))
    answered = (_edge_flags(pairs, lists).join(common, ["user_a", "user_b"], "left")
                .select(F.col("user_a").alias("lo"), F.col("user_b").alias("hi"),
                        F.when(F.col("a_lists_b") & F.col("b_lists_a"), F.lit("mutual"))
                        .when(F.col("a_lists_b") | F.col("b_lists_a"), F.lit("one_way"))
                        .otherwise(F.lit("none")).alias("status"),
                        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_common")))
    keyed = requests.select("request_id", "user_a", "user_b",
                            F.least("user_a", "user_b").alias("lo"), F.greatest("user_a", "user_b").alias("hi"))
    invalid = F.col("user_a").isNull() | F.col("user_b").isNull() | (F.col("user_a") == F.col("user_b"))
    return (keyed.join(answered, ["lo", "hi"], "left")
            .select("request_id", "user_a", "user_b",
                    F.when(invalid, F.lit("invalid")).otherwise(F.col("status")).alias("status"),
                    F.when(invalid, F.lit(None).cast("bigint")).otherwise(F.col("n_common")).alias("n_common")))


def friend_degrees(lists: DataFrame) -> DataFrame:
    """Per node: ``out_degree`` (list size), ``in_degree`` (lists holding it), ``mutual_degree``."""
    zero = F.lit(0).cast("bigint")
    outs = lists.select("user_id", F.size("friends").cast("bigint").alias("o"), zero.alias("i"), zero.alias("m"))
    ins = friend_edges(lists).select(F.col("dst").alias("user_id"), zero.alias("o"),
                                     F.lit(1).cast("bigint").alias("i"), zero.alias("m"))
    mut = (reciprocal_pairs(lists).select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
           .select("user_id", zero.alias("o"), zero.alias("i"), F.lit(1).cast("bigint").alias("m")))
    return (outs.unionByName(ins).unionByName(mut).groupBy("user_id")
            .agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"), F.sum("m").alias("mutual_degree")))


def degree_histogram(lists: DataFrame) -> DataFrame:
    """Users owning a list, counted by list size: ``out_degree, n_users``."""
    return (lists.groupBy(F.size("friends").cast("bigint").alias("out_degree"))
            .agg(F.count(F.lit(1)).alias("n_users")))


def one_way_edges(lists: DataFrame) -> DataFrame:
    """Edges ``src -> dst`` (``src != dst``) not listed back, with ``target_has_list``."""
    e = friend_edges(lists).where(F.col("src") != F.col("dst"))
    single = (e.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("src", "dst")).alias("edge"))
              .where(F.col("n") == 1).select("edge.src", "edge.dst"))
    owners = lists.select(F.col("user_id").alias("dst"), F.lit(True).alias("owns"))
    return (single.join(spread(owners), "dst", "left")
            .select("src", "dst", F.coalesce("owns", F.lit(False)).alias("target_has_list")))


def user_reciprocity(lists: DataFrame) -> DataFrame:
    """Share of the people a user lists who list them back: ``n_listed, n_returned, ratio``."""
    listed = lists.select(
        "user_id",
        F.size(F.filter("friends", lambda f: f != F.col("user_id"))).cast("bigint").alias("n_listed"))
    returned = (reciprocal_pairs(lists).select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_returned")))
    return (listed.where(F.col("n_listed") >= 1).join(returned, "user_id", "left")
            .select("user_id", "n_listed", F.coalesce("n_returned", F.lit(0)).cast("bigint").alias("n_returned"))
            .withColumn("ratio", F.col("n_returned") / F.col("n_listed")))


def graph_nodes(lists: DataFrame) -> DataFrame:
    """Every id that owns a list or appears in one: ``user_id, n_listing, owns_list``."""
    owners = lists.select("user_id", F.lit(0).cast("bigint").alias("c"), F.lit(True).alias("owns"))
    listed = friend_edges(lists).select(F.col("dst").alias("user_id"), F.lit(1).cast("bigint").alias("c"),
                                        F.lit(False).alias("owns"))
    return (owners.unionByName(listed).groupBy("user_id")
            .agg(F.sum("c").alias("n_listing"), F.max("owns").alias("owns_list")))


def users_without_profile(lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Graph ids with no profile row: ``user_id, n_listing, owns_list``."""
    return graph_nodes(lists).join(profiles.select("user_id"), "user_id", "left_anti")


def friendship_periods(events: DataFrame) -> DataFrame:
    """From when to when each user listed each friend: ``user_id, friend_id, valid_from, valid_to``.

    At a time with several changes of one friendship a removal wins. A period
    that has not ended has a null end. Repeated adds and removals change nothing.
    """
    moments = events.groupBy("user_id", "friend_id", "event_time").agg(F.every(F.col("action") == "add").alias("listed"))
    order = Window.partitionBy("user_id", "friend_id").orderBy("event_time")
    changes = (moments.withColumn("before", F.coalesce(F.lag("listed").over(order), F.lit(False)))
               .where(F.col("listed") != F.col("before")))
    return (changes.withColumn("valid_to", F.lead("event_time").over(order)).where("listed")
            .select("user_id", "friend_id", F.col("event_time").alias("valid_from"), "valid_to"))

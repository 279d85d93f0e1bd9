"""Operators that attach user profiles to the friendship graph.

Profiles are a dimension with one row per user, which grows with the user base.
They are spread before each join (see ``joins.spread``), so that adaptive
execution can split the partition of a friend whom very many users list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialframe.operators.graph import canonical_friend_pairs, common_friends, friend_edges, lists_of_requested, reciprocal_pairs
from socialframe.operators.joins import spread
from socialframe.sources.pairs import requested_pairs


def _as_of(as_of_year: int | None) -> Column:
    return F.year(F.current_date()) if as_of_year is None else F.lit(int(as_of_year))


def user_ages(profiles: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Age in whole calendar years (``as_of_year`` minus birth year): ``user_id, age``; NULL if unknown."""
    return profiles.select("user_id", (_as_of(as_of_year) - F.year("birth_date")).cast("bigint").alias("age"))


def user_labels(profiles: DataFrame) -> DataFrame:
    """Display label ``name:dob`` exactly as read: ``user_id, label``."""
    return profiles.select("user_id", F.concat(F.col("name"), F.lit(":"), F.col("dob")).alias("label"))


def _friend_ages(lists: DataFrame, profiles: DataFrame, as_of_year: int | None) -> DataFrame:
    ages = user_ages(profiles, as_of_year).select(F.col("user_id").alias("dst"), "age")
    return friend_edges(lists).join(spread(ages), "dst", "left")


def max_friend_age(lists: DataFrame, profiles: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Age of each user's oldest listed friend, never below 0: ``user_id, max_friend_age``.

    Users with an empty list get no row; friends without a known age are
    skipped, giving 0 when no friend has one.
    """
    return (_friend_ages(lists, profiles, as_of_year).groupBy(F.col("src").alias("user_id"))
            .agg(F.greatest(F.lit(0).cast("bigint"), F.max("age")).alias("max_friend_age")))


def friend_age_summary(lists: DataFrame, profiles: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Ages of each user's friends with a known age: ``n_known, min_age, max_age, avg_age``."""
    known = _friend_ages(lists, profiles, as_of_year).where(F.col("age").isNotNull())
    return (known.groupBy(F.col("src").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("n_known"), F.min("age").alias("min_age"),
                 F.max("age").alias("max_age"), F.avg("age").alias("avg_age")))


def oldest_friend_details(lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each user's earliest-born listed friend (ties to the smaller id) with name and birth date."""
    born = profiles.where(F.col("birth_date").isNotNull()).select(
        F.col("user_id").alias("dst"), "name", "birth_date")
    oldest = F.min(F.struct("birth_date", "dst", "name"))
    return (friend_edges(lists).join(spread(born), "dst").groupBy(F.col("src").alias("user_id"))
            .agg(oldest.alias("o"))
            .select("user_id", F.col("o.dst").alias("friend_id"), F.col("o.name").alias("friend_name"),
                    F.col("o.birth_date").alias("birth_date")))


def mutual_friend_details(lists: DataFrame, profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """``name:dob`` of every friend both users list, for requested pairs in their given order.

    The users need not be friends. A pair gets a row when either user has a
    non-empty list; a friend without a profile gives a NULL label, and a pair
    naming one user twice gets ``[]``.
    """
    pairs, lists = requested_pairs(requests), lists_of_requested(lists, requests)
    sizes = lists.select(F.col("user_id"), F.size("friends").alias("d"))
    kept = (pairs.join(sizes.select(F.col("user_id").alias("user_a"), F.col("d").alias("da")), "user_a", "left")
            .join(sizes.select(F.col("user_id").alias("user_b"), F.col("d").alias("db")), "user_b", "left")
            .where((F.coalesce("da", F.lit(0)) > 0) | (F.coalesce("db", F.lit(0)) > 0))
            .select("user_a", "user_b"))
    distinct_users = kept.where(F.col("user_a") != F.col("user_b"))
    labels = user_labels(profiles).select(F.col("user_id").alias("friend_id"), "label")
    labelled = common_friends(distinct_users, lists).join(spread(labels), "friend_id", "left")
    details = (labelled.groupBy("user_a", "user_b")
               .agg(F.array_sort(F.collect_list(F.struct("friend_id", "label"))).alias("d"))
               .select("user_a", "user_b", F.transform("d", lambda x: x["label"]).alias("details")))
    empty = F.array().cast("array<string>")
    return (kept.join(details, ["user_a", "user_b"], "left")
            .select("user_a", "user_b",
                    F.when(F.col("user_a") == F.col("user_b"), empty)
                    .otherwise(F.coalesce("details", empty)).alias("details")))


def friend_locality(lists: DataFrame, locations: DataFrame) -> DataFrame:
    """How local each user's listed friends are.

    For every user with a known city and state and at least one listed friend
    (self excluded) whose city and state are known: ``user_id, n_located,
    n_same_city, n_same_state, same_city_share, same_state_share``. Same city
    means the same city in the same state.
    """
    known = locations.where(F.col("city").isNotNull() & F.col("state").isNotNull())
    edges = friend_edges(lists).where(F.col("src") != F.col("dst"))
    pairs = (edges.join(known.select(F.col("user_id").alias("src"), F.col("city").alias("city_u"),
                                     F.col("state").alias("state_u")), "src")
             .join(spread(known.select(F.col("user_id").alias("dst"), F.col("city").alias("city_v"),
                                       F.col("state").alias("state_v"))), "dst"))
    same_state = F.col("state_u") == F.col("state_v")
    same_city = same_state & (F.col("city_u") == F.col("city_v"))
    return (pairs.groupBy(F.col("src").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("n_located"),
                 F.count(F.when(same_city, F.lit(1))).alias("n_same_city"),
                 F.count(F.when(same_state, F.lit(1))).alias("n_same_state"))
            .withColumn("same_city_share", F.col("n_same_city") / F.col("n_located"))
            .withColumn("same_state_share", F.col("n_same_state") / F.col("n_located")))


def age_gap_of_friends(lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reciprocal pairs counted by the gap between their birth years: ``year_gap, n_pairs``.

    Only pairs where both users have a readable birth date count; the gap is
    the absolute difference of the two birth years.
    """
    born = profiles.where(F.col("birth_date").isNotNull()).select("user_id", F.year("birth_date").alias("y"))
    pairs = (reciprocal_pairs(lists)
             .join(spread(born.select(F.col("user_id").alias("user_a"), F.col("y").alias("y_a"))), "user_a")
             .join(spread(born.select(F.col("user_id").alias("user_b"), F.col("y").alias("y_b"))), "user_b"))
    return (pairs.groupBy(F.abs(F.col("y_a") - F.col("y_b")).cast("bigint").alias("year_gap"))
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def state_friend_flows(lists: DataFrame, states: DataFrame) -> DataFrame:
    """Friendships between users of each two states: ``state_a <= state_b, n_friendships, n_mutual``.

    A pair of users counts once, however many of the two list the other;
    ``n_mutual`` counts those who both do. Users without a state have ``''``.
    """
    state = lambda user, name: spread(states.select(F.col("user_id").alias(user), F.col("state").alias(name)))
    pairs = (canonical_friend_pairs(lists).join(state("user_a", "s"), "user_a", "left")
             .join(state("user_b", "t"), "user_b", "left").na.fill("", ["s", "t"]))
    return (pairs.groupBy(F.least("s", "t").alias("state_a"), F.greatest("s", "t").alias("state_b"))
            .agg(F.count(F.lit(1)).alias("n_friendships"), F.count_if("reciprocal").alias("n_mutual")))


def birthday_reminders(lists: DataFrame, profiles: DataFrame, first_day: str = "2025-02-25", days: int = 7) -> DataFrame:
    """Birthdays of listed friends in the ``days`` days (365 at most) from ``first_day``.

    Returns ``user_id, friend_id, friend_name, birthday, turns`` for each user who lists
    the friend. Someone born on 29 February has their birthday on the 28th in other
    than leap years. Users are not reminded of themselves.
    """
    if not 0 <= days <= 365:
        raise ValueError("days must be between 0 and 365")
    start = F.to_date(F.lit(first_day))
    # Whole years after the date of birth end on 28 February where there is no 29th.
    age = F.explode(F.array(*(F.year(start) + k - F.year("birth_date") for k in (0, 1)))).alias("turns")
    birthday = F.add_months("birth_date", 12 * F.col("turns"))
    soon = (profiles.where(F.col("birth_date").isNotNull())
            .select(F.col("user_id").alias("dst"), F.col("name").alias("friend_name"), "birth_date", age)
            .withColumn("birthday", birthday)
            .where((F.col("turns") > 0) & (F.col("birthday") >= start) & (F.col("birthday") < F.date_add(start, days))))
    return (friend_edges(lists).where("src <> dst").join(spread(soon), "dst")
            .select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id"), "friend_name", "birthday",
                    F.col("turns").cast("bigint").alias("turns")))

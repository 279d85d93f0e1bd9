"""Campaign seeds, adjusted ratings and backtests against plain Python and numpy; their jobs through the command line."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from socialframe.operators.adjusted import reviewer_adjusted_ratings
from socialframe.operators.business import business_recommendations
from socialframe.plans import cli, jobs
from socialframe.plans import queries as q
from socialframe.plans import tables
from helpers import shuffled_bytes


@pytest.mark.parametrize("damping", [5.0, 0.5])
def test_adjusted_ratings_solve_the_least_squares_problem(spark, data_root, damping):
    reviews = tables.reviews(spark, str(data_root / "sf0.001")).cache()
    rows = reviews.collect()
    names = {name: k for k, name in enumerate(dict.fromkeys([("u", r.reviewer_id) for r in rows] + [("b", r.business_id) for r in rows]))}
    stars = np.array([r.stars for r in rows])
    design = np.zeros((len(rows), len(names)))
    for k, r in enumerate(rows):
        design[k, [names["u", r.reviewer_id], names["b", r.business_id]]] = 1
    offsets = np.linalg.solve(design.T @ design + damping * np.eye(len(names)), design.T @ (stars - stars.mean()))
    got = reviewer_adjusted_ratings(reviews, damping).collect()
    reviews.unpersist()
    assert len(got) == len({r.business_id for r in rows})
    for r in got:
        assert r.adjusted_stars == pytest.approx(stars.mean() + offsets[names["b", r.business_id]], rel=1e-5)


def test_hits_are_recommendations_that_later_reviews_confirm(spark, data_root):
    folder = str(data_root / "sf0.01")
    dated = tables.dated_reviews(spark, folder)
    earlier = dated.where("posted_at < '2024-10-01'")
    known, likes, offers = defaultdict(set), defaultdict(set), defaultdict(dict)
    for r in dated.collect():
        if r.posted_at < dt.datetime(2024, 10, 1):
            known[r.reviewer_id].add(r.business_id)
        elif r.stars >= 4:
            likes[r.reviewer_id].add(r.business_id)
    for r in business_recommendations(earlier.drop("posted_at")).collect():
        offers[r.reviewer_id][r.business_id] = r.rank
    want = set()
    for reviewer, seen in known.items():
        if new := likes[reviewer] - seen:
            hits = [offers[reviewer][b] for b in new if b in offers[reviewer]]
            want.add((reviewer, len(new), len(offers[reviewer]), len(hits), min(hits, default=None)))
    got = {tuple(r) for r in q.recommendation_backtest_job(spark, folder).collect()}
    assert got == want and any(row[3] for row in got)


def _save(spark, path, rows, schema="line_no long, value string"):
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return str(path)


def _text(folder):
    return sorted(line for part in folder.glob("part-*") for line in part.read_text().splitlines())


def test_erased_users_are_gone_from_every_table(spark, data_root, tmp_path):
    folder, out = data_root / "odd", tmp_path / "clean"
    names = ("erasure_requests", "friend_lines", "profile_lines", "mutual_lines", "pair_requests", "friend_events", "new_friendships")
    inputs = [word for name in names for word in ("--input", f"{name}={folder}/{name}.parquet")]
    for _ in range(2):
        cli.main(["erase_users_job", *inputs, "--output", str(out)])
    gone = {r.user_id for r in spark.read.parquet(f"{folder}/erasure_requests.parquet").collect()} - {None}
    path = str(folder)
    before = {"friend_lists": tables.friend_lists(spark, path), "profiles": tables.profiles(spark, path),
              "pair_lists": tables.pair_lists(spark, path), "pair_requests": tables.pair_requests(spark, path),
              "friend_events": tables.friend_events(spark, path),
              "new_friendships": spark.read.parquet(f"{path}/new_friendships.parquet")}
    ids, lost = ("user_id", "friend_id", "user_a", "user_b"), 0
    for name, table in before.items():
        want = []
        for row in map(lambda r: r.asDict(), table.collect()):
            if not gone & {row.get(i) for i in ids}:
                want.append(str({k: [x for x in v if x not in gone] if isinstance(v, list) else v for k, v in row.items()}))
        got = [str(r.asDict()) for r in spark.read.parquet(f"{out}/{name}").select(table.columns).collect()]
        assert sorted(got) == sorted(want), name
        lost += table.count() - len(got)
    assert lost > 0 and spark.read.parquet(f"{out}/report").count() == len(gone)


def test_backtest_job_saves_both_parts(spark, data_root, tmp_path):
    inputs = [word for name in ("review_lines", "review_times") for word in
              ("--input", f"{name}={data_root}/sf0.001/{name}.parquet")]
    cli.main(["recommendation_backtest_job", *inputs, "--output", str(tmp_path), "--param", "liked=3.5",
              "--param", "split_time=2024-07-01 00:00:00+00:00"])
    earlier, later = (spark.read.parquet(f"{tmp_path}/{part}") for part in ("earlier", "later"))
    dated = tables.dated_reviews(spark, str(data_root / "sf0.001"))
    assert earlier.count() == dated.where("posted_at < '2024-07-01'").count() > 0
    assert earlier.count() + later.count() == dated.count() and _text(tmp_path / "hits")


def test_the_result_of_a_backtest_is_stored_once(spark, tmp_path):
    """Made-up reviews: a and b like x and y, and a third reviewer finds y later, as recommended."""
    moments = {"a x": 1, "a y": 1, "b x": 1, "b y": 1, "c x": 1, "c y": 12}
    lines = [(i, f"r{i}::{pair[0]}::{pair[2]}::5.0") for i, pair in enumerate(moments)]
    times = [(i, f"r{i}", dt.datetime(2024, month, 1)) for i, month in enumerate(moments.values())]
    spark.createDataFrame(lines, "line_no long, value string").write.parquet(str(tmp_path / "lines.parquet"))
    spark.createDataFrame(times, "entry_id long, review_id string, posted_at timestamp").write.parquet(str(tmp_path / "times"))
    result = jobs.recommendation_backtest_job(spark, str(tmp_path / "lines.parquet"), str(tmp_path / "times"), str(tmp_path / "out"))
    assert shuffled_bytes(result) == 0
    assert [tuple(r) for r in result.collect()] == [("c", 1, 1, 1, 1)]

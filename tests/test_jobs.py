"""Batch jobs run through the command line: exact lines, order, and what a second run does."""

from __future__ import annotations

import pytest

from socialframe.plans import cli
from socialframe.sources.lines import read_lines
from socialframe.sources.profiles import profile_locations


def _lines(folder) -> list[str]:
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


@pytest.fixture
def inputs(spark, tmp_path):
    """A made-up graph: 1, 2 and 10 list each other, 3 is listed by 1 only; one line is unusable."""
    def save(name, values):
        path = str(tmp_path / f"{name}.parquet")
        spark.createDataFrame(list(enumerate(values)), "line_no long, value string").write.parquet(path)
        return f"{name}={path}"
    return {"friends": save("friend_lines", ["1\t2,3,10", "2\t1,10", "10\t1,2", "no tab"]),
            "business": save("business_lines", ["b1::1 Road, Stanford, CA::List(Food, Bars)", "b2::2 Road::List(Food)"])}


def test_counts_job_writes_keyed_lines_and_keeps_earlier_output(inputs, tmp_path):
    out = tmp_path / "dt=2024"
    args = ["mutual_friend_counts_job", "--input", inputs["friends"], "--output", str(out)]
    assert cli.main(args) == 0
    assert sorted(_lines(out)) == ["1,10\t1", "1,2\t1", "2,10\t1"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(args)


def test_all_edges_job_replaces_earlier_output_in_key_order(inputs, tmp_path):
    out = tmp_path / "lists"
    args = ["mutual_friends_all_edges_job", "--input", inputs["friends"], "--output", f"output={out}"]
    assert cli.main(args) == 0 and cli.main(args) == 0
    assert sorted(_lines(out)) == ["1,10\t2", "1,2\t10", "1,3\t", "2,10\t1"]
    for part in out.glob("part-*"):
        keys = [line.split("\t")[0] for line in part.read_text().splitlines()]
        assert keys == sorted(keys)


def test_quarantine_job_saves_rejected_lines(spark, inputs, tmp_path):
    out = tmp_path / "rejects"
    cli.main(["quarantine_job", "--input", inputs["friends"], "--input", inputs["business"], "--output", str(out)])
    rows = spark.read.parquet(str(out)).collect()
    assert [(r["source"], r["value"], r["reason"]) for r in rows] == [("friend_lines", "no tab", "no_tab")]


def test_category_job_writes_tab_separated_lines(inputs, tmp_path):
    cli.main(["category_counts_job", "--input", inputs["business"], "--output", str(tmp_path / "counts")])
    assert sorted(_lines(tmp_path / "counts")) == ["Bars\t1", "Food\t2"]


def test_exported_lists_are_sorted_over_all_files_and_read_back(spark, inputs, tmp_path):
    out = tmp_path / "lists"
    args = ["export_friend_lists_job", "--input", inputs["friends"], "--output", str(out)]
    assert cli.main(args) == 0 and cli.main(args) == 0
    assert _lines(out) == ["1\t2,3,10", "10\t1,2", "2\t1,10"]


def test_text_part_files_are_numbered_in_reading_order_by_one_scan(spark, tmp_path):
    """Files come in order of their names, lines in order within a file, also where Spark cuts a file in splits."""
    folder = tmp_path / "dt=2024 é"
    folder.mkdir()
    parts = {f"part-{k:05d}": [f"{k}:{n}" + "x" * (n % 7) for n in range(size)] for k, size in enumerate([3, 0, 5000, 1, 700])}
    for name, values in parts.items():
        (folder / name).write_text("".join(f"{v}\n" for v in values))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        lines = read_lines(spark, str(folder))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r.value for r in sorted(rows, key=lambda r: r.line_no)] == [v for name in sorted(parts) for v in parts[name]]
    assert len({r.line_no for r in rows}) == len(rows) and plan.count("FileScan text") == 1


def test_last_profile_line_wins_across_text_files(spark, tmp_path):
    """Made-up profiles: the user moves house in the second file."""
    folder = tmp_path / "profiles"
    folder.mkdir()
    line = "7,Ann,Lee,1 Road,{},CA,90000,US,ann,1/2/1990\n"
    (folder / "part-00000").write_text(line.format("Old") * 3)
    (folder / "part-00001").write_text(line.format("New"))
    assert [r.city for r in profile_locations(read_lines(spark, str(folder))).collect()] == ["new"]


@pytest.fixture
def social(spark, tmp_path):
    """Made-up inputs of every job. Users 1, 2 and 3 list each other and 9, who has no profile; 4 lists 1 only."""
    def save(name, rows, schema="line_no long, value string"):
        path = str(tmp_path / f"in-{name}.parquet")
        spark.createDataFrame(rows, schema).write.parquet(path)
        return ["--input", f"{name}={path}"]

    def lines(name, *values):
        return save(name, list(enumerate(values)))

    person = "{},{},Lee,1 Road,Town,CA,90000,US,u,{}".format
    return {
        "friends": lines("friend_lines", "1\t2,3,9", "2\t1,3,9", "3\t1,2,9", "4\t1", "5\t"),
        "profiles": lines("profile_lines", person(1, "Ann", "1/2/1990"), person(2, "Bob", "3/4/1980"),
                          person(3, "Cy", "bad"), person(2, "Bo", "3/4/1970")),
        "pairs": save("pair_requests", [(1, 2, 1), (2, 1, 4), (3, 3, 4), (4, 1, 2), (5, 2, None)],
                      "request_id long, user_a long, user_b long"),
        "business": lines("business_lines", "b1::1 Road, Stanford, CA::List(Food, Bars)", "b2::2 Road, Reno, NV::List(Food)",
                          "b1::1 Road, Stanford, CA::List(Food, Bars)", "b3::Stanford Road, Reno, NV::List()"),
        "reviews": lines("review_lines", "r1::ann::b1::4.0", "r2::bob::b1::3", "r2::bob::b1::3", "r3::cy::b2::5",
                         "r4::cy::b3::1.5", "r5::cy::b1::bad", "r6::dan::b1::3.0"),
    }


def _run(job, *inputs, **named):
    outputs = [value for name, path in named.items() if name != "params" for value in ("--output", f"{name}={path}")]
    params = [value for item in named.get("params", ()) for value in ("--param", item)]
    return cli.main([job, *[word for given in inputs for word in given], *outputs, *params])


def test_mutual_friends_job_writes_exact_lists_and_replaces_them(social, tmp_path):
    out = tmp_path / "mutual"
    for _ in range(2):
        _run("mutual_friends_job", social["friends"], social["pairs"], output=out)
        assert sorted(_lines(out)) == ["1,2\t3,9", "1,4\t"]


def test_chained_job_reads_all_lists_back_and_saves_both_results(social, tmp_path):
    lists, top = tmp_path / "lists", tmp_path / "top"
    for _ in range(2):
        _run("mutual_friends_then_top_pair", social["friends"], social["pairs"], lists_output=lists, output=top)
        assert sorted(_lines(lists)) == ["1,2\t3,9", "1,4\t"] and _lines(top) == ["1,2\t2"]


def test_top_pair_job_reads_every_text_part_file(tmp_path):
    """The longest list lies in the last file; one pair is spread over two files."""
    folder, out = tmp_path / "saved", tmp_path / "top"
    folder.mkdir()
    for name, text in {"part-00000": "1,2\t5,6\n3,4\t7\n", "part-00001": "", "part-00002": "3,4\t8,9,7\nbroken\n"}.items():
        (folder / name).write_text(text)
    for _ in range(2):
        _run("top_mutual_pair_job", ["--input", f"mutual_lines={folder}"], output=out)
        assert _lines(out) == ["3,4\t3"]


def test_details_job_joins_labels_without_separator(social, tmp_path):
    """Pairs keep the order of their request. User 3 has an unreadable birth date, which is printed as it was read; 9 has no profile."""
    out = tmp_path / "details"
    for _ in range(2):
        _run("mutual_friend_details_job", social["friends"], social["profiles"], social["pairs"], output=out)
        assert sorted(_lines(out)) == ["1 2\tCy:badnull", "1 4\t", "2 1\tCy:badnull", "3 4\tAnn:1/2/1990"]


def test_oldest_friend_job_writes_one_age_per_user(social, tmp_path):
    out = tmp_path / "ages"
    for _ in range(2):
        _run("max_friend_age_job", social["friends"], social["profiles"], output=out, params=["as_of_year=2024"])
        assert sorted(_lines(out)) == ["1\t54", "2\t34", "3\t54", "4\t34"]


def _refuses_to_overwrite(job, *inputs, **named):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        _run(job, *inputs, **named)


def test_tied_pairs_job_writes_all_of_them_once(social, tmp_path):
    named = {"output": tmp_path / "tied"}
    _run("max_mutual_pairs_job", social["friends"], **named)
    assert sorted(_lines(named["output"])) == ["1,2\t2", "1,3\t2", "2,3\t2"]
    _refuses_to_overwrite("max_mutual_pairs_job", social["friends"], **named)


def test_address_job_writes_a_line_per_review_of_matching_businesses(social, tmp_path):
    """The text may stand anywhere in the address; equal lines of reviews count once."""
    named = {"output": tmp_path / "ratings", "params": ["needle=Stanford"]}
    _run("ratings_by_address_job", social["business"], social["reviews"], **named)
    assert sorted(_lines(named["output"])) == ["ann\t4.0", "bob\t3.0", "cy\t1.5", "dan\t3.0"]
    _refuses_to_overwrite("ratings_by_address_job", social["business"], social["reviews"], **named)


def test_top_businesses_job_writes_unrounded_averages(social, tmp_path):
    named = {"output": tmp_path / "best", "params": ["k=2"]}
    _run("top_businesses_job", social["business"], social["reviews"], **named)
    assert _lines(named["output"]) == ["b2\t2 Road, Reno, NV\tList(Food)\t5.0",
                                       "b1\t1 Road, Stanford, CA\tList(Food, Bars)\t3.3333333333333335"]
    _refuses_to_overwrite("top_businesses_job", social["business"], social["reviews"], **named)


def test_top_categories_job_writes_the_most_frequent_first(social, tmp_path):
    named = {"output": tmp_path / "categories", "params": ["k=1"]}
    _run("top_categories_job", social["business"], **named)
    assert _lines(named["output"]) == ["Food\t2"]
    _refuses_to_overwrite("top_categories_job", social["business"], **named)


def test_load_job_writes_every_table_and_its_bad_lines(spark, social, tmp_path):
    saved, out = tmp_path / "lists", tmp_path / "tables"
    saved.mkdir()
    (saved / "part-00000").write_text("1,2\t3,9\nbroken\n")
    for _ in range(2):
        _run("load_files_job", social["friends"], social["profiles"], social["business"], social["reviews"],
             ["--input", f"mutual_lines={saved}"], output=out)
        read = lambda table: sorted(map(tuple, spark.read.parquet(f"{out}/{table}").collect()))
        assert read("friend_lists") == [(1, [2, 3, 9]), (2, [1, 3, 9]), (3, [1, 2, 9]), (4, [1]), (5, [])]
        assert [row[:3] for row in read("profiles")] == [(1, "Ann", "1/2/1990"), (2, "Bo", "3/4/1970"), (3, "Cy", "bad")]
        assert [row[0] for row in read("businesses")] == ["b1", "b2", "b3"]
        assert [(row[0], row[3]) for row in read("reviews")] == [("r1", 4.0), ("r2", 3.0), ("r3", 5.0), ("r4", 1.5), ("r6", 3.0)]
        assert read("pair_lists") == [(1, 2, [3, 9])]
        assert sorted((row[0], row[2], row[3]) for row in read("quarantine")) == [
            ("mutual_lines", "broken", "no_tab"), ("profile_lines", "3,Cy,Lee,1 Road,Town,CA,90000,US,u,bad", "bad_date"),
            ("review_lines", "r5::cy::b1::bad", "bad_stars")]

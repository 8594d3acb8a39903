"""Positions over a total order: with ties, nulls, groups and without rows."""

import random

from pyspark.sql import functions as F

from curata.operators.ranking import newest_first, positions


def test_positions_are_gapless_and_ordered(spark):
    values = random.Random(1).choices([None, *range(300)], k=5000)
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value int, place int")
    got = sorted(positions(df, [F.col("value"), -F.col("place")]).collect(), key=lambda r: r.position)
    want = sorted(enumerate(values), key=lambda p: (p[1] is not None, p[1] or 0, -p[0]))
    assert [(r.place, r.value) for r in got] == want
    assert [r.position for r in got] == list(range(1, 5001))


def test_equal_rows_get_positions_of_their_own(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 2, "name string")
    got = positions(df, [F.col("name")], "n").collect()
    assert sorted(r.n for r in got) == list(range(1, 53)) and {r.n for r in got if r.name == "b"} == {51, 52}


def test_each_group_is_numbered_on_its_own(spark):
    df = spark.createDataFrame([(g, i) for g in ("x", "y", None) for i in range(400)], "key string, row int")
    got = positions(df, [-F.col("row")], within="key").collect()
    assert {(r.key, r.row): r.position for r in got} == {(g, i): 400 - i for g in ("x", "y", None) for i in range(400)}


def test_no_rows(spark):
    df = spark.createDataFrame([], "created_at timestamp")
    assert positions(df, newest_first("created_at")).collect() == []

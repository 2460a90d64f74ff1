"""Samples carried forward to instants, JSON objects told from broken text, and replays up to a time."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators import series

START = datetime(2024, 3, 1)


@pytest.mark.parametrize("lookback", [20, 60, 61, 150, 300])
def test_latest_samples_equal_a_search_at_every_instant(spark, lookback):
    seconds = {"a": [0, 1, 59, 60, 61, 400], "b": [30, 120, 121, 299], "c": [5]}
    samples = [(s, START + timedelta(seconds=t), float(t)) for s, ts in seconds.items() for t in ts]
    df = spark.createDataFrame(samples, "_sid string, ts timestamp_ntz, value double")
    got = {(r["_sid"], (r["eval_ts"] - START).seconds): r["value"] for r in series.latest_per_instant(df, [], 60, lookback).collect()}
    want = {}
    for s, ts in seconds.items():
        for t in range(0, 1200, 60):
            if covered := [x for x in ts if t - lookback < x <= t]:
                want[s, t] = float(max(covered))
    assert got == want


def test_incidents_end_at_any_missing_instant(spark):
    minutes = [0, 1, 2, 4, 1439, 1440, 1441]
    firing = spark.createDataFrame([(START + timedelta(minutes=m), 80.0 + m) for m in minutes], "eval_ts timestamp_ntz, utilization_pct double")
    got = sorted(((r["started_at"] - START).total_seconds() / 60, r["instants"], r["peak_pct"]) for r in series.incidents(firing, 60).collect())
    assert got == [(0, 3, 82.0), (4, 1, 84.0), (1439, 3, 1521.0)]


def test_a_repeated_pair_does_not_make_another_series(spark):
    dumps = spark.createDataFrame([("a - 1, b - 2",), ("b - 2, a - 1, b - 2",), ("a - 1, b - 3",)], "series string")
    assert dumps.select(series.series_id(F.col("series"))).distinct().count() == 2


def test_json_objects_with_anything_after_them_are_broken(spark):
    good = ['{"a": 1}', ' {"a": [1, "]"]} ', "{}"]
    bad = ['{"a": 1}] junk', '{"a": 1} x', '{"a": 1', "[1]", "1", "", None, '{"a": 1}, {"b": 2}', "{'a': 1}"]
    df = spark.createDataFrame([(x,) for x in good + bad], "t string")
    assert [r[0] for r in df.select(text.is_json_object(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)

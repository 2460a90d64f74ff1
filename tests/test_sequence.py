import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import sequence


def _data(spark):
    rnd = random.Random(7)
    # one hot key holding most rows, as the scans must survive
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 6), i, rnd.randint(0, 1), rnd.random()) for i in range(400)]
    rows += [(None, 1000, 1, 0.5)]  # null keys are left to callers; dropped here
    return spark.createDataFrame(rows, "k int, t bigint, f int, v double").where("k IS NOT NULL")


def test_keyed_lag_matches_plain_window(spark):
    df = _data(spark).withColumn("_b", sequence.position_bucket(F.col("t"), 7))
    got = sequence.keyed_lag(df, ["k"], ["t"], "_b", {"v": "pv", "t": "pt"}, exists_as="has")
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt"))
    a = sorted(got.select("k", "t", "pv", "pt").collect())
    b = sorted(want.collect())
    assert a == b
    assert got.where("has").count() == df.count() - df.select("k").distinct().count()


def test_keyed_lead_matches_plain_window(spark):
    df = _data(spark).withColumn("_b", sequence.position_bucket(F.col("t"), 5))
    got = sequence.keyed_lead(df, ["k"], ["t"], "_b", {"v": "nv"})
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lead("v").over(w).alias("nv"))
    assert sorted(got.select("k", "t", "nv").collect()) == sorted(want.collect())


def test_running_sum_matches_plain_window(spark):
    df = _data(spark).withColumn("_b", sequence.position_bucket(F.col("t"), 11))
    got = sequence.keyed_running_sum(df, ["k"], ["t"], "_b", "f", "rs")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "t", F.sum("f").over(w).cast("bigint").alias("rs"))
    assert sorted(got.select("k", "t", "rs").collect()) == sorted(want.collect())


def test_only_keys_with_many_rows_are_spread(spark, monkeypatch):
    def buckets(df):
        spread = df.withColumn("_b", sequence.spread_bucket(df, "k", sequence.position_bucket(F.col("t"), 50)))
        return {r["k"]: r["n"] for r in spread.groupBy("k").agg(F.count_distinct("_b").alias("n")).collect()}

    # key 1 holds more than a quarter of the rows
    monkeypatch.setattr(sequence, "MOST_SPREAD", 4)
    assert buckets(_data(spark)) == {1: 8, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
    missing = spark.createDataFrame([(None, 0), (None, 900)], "k int, t bigint")
    assert buckets(missing) == {None: 1}
    assert buckets(missing.limit(0)) == {}
    # more keys with many rows than may be listed
    monkeypatch.setattr(sequence, "WHOLE_KEY_ROWS", 5)
    assert min(buckets(_data(spark)).values()) > 1


def test_scans_of_spread_and_whole_keys_match_plain_windows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "MOST_SPREAD", 4)
    df = _data(spark)
    df = df.withColumn("_b", sequence.spread_bucket(df, "k", sequence.position_bucket(F.col("t"), 50)))
    got = sequence.keyed_running_sum(df, ["k"], ["t"], "_b", "f", "rs")
    got = sequence.keyed_lead(got, ["k"], ["t"], "_b", {"v": "nv"})
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.sum("f").over(w).alias("rs"), F.lead("v").over(w).alias("nv"))
    assert sorted(got.select("k", "t", "rs", "nv").collect()) == sorted(want.collect())


def test_neighbours_are_looked_up_only_where_they_are_used(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 9, 6), (2, 1, 7), (None, 1, 8), (None, 9, 9)], "k int, t bigint, v int")
    df = df.withColumn("_b", sequence.position_bucket(F.col("t"), 5))
    lagged = sequence.keyed_lag(df, ["k"], ["t"], "_b", {"v": "pv"}, exists_as="has")
    # rows without a key have no place in a sequence
    rows = [(1, 1, None, False), (1, 9, 5, True), (2, 1, None, False)]
    assert sorted(map(tuple, lagged.select("k", "t", "pv", "has").collect()), key=lambda r: r[:2]) == rows
    totals = lagged.groupBy("k").agg(F.sum("v").alias("v"))
    assert sorted(map(tuple, totals.collect())) == [(1, 11), (2, 7)]
    assert "Join" not in totals._jdf.queryExecution().optimizedPlan().toString()

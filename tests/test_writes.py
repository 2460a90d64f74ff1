import glob
import os

import pytest
from pyspark.sql import functions as F
from tidewater.sources import sinks


def test_append_new_is_idempotent(spark, scratch):
    df = spark.createDataFrame([("t", "j", "1", "s", "m"), ("t", "j", "2", "s", "m")],
                               "topic string, job_name string, alert_ref string, subject string, message string")
    box = f"{scratch}/outbox"
    sinks.append_new(df, box, ["topic", "job_name", "alert_ref"])
    sinks.append_new(df, box, ["topic", "job_name", "alert_ref"])
    changed = df.withColumn("message", F.lit("changed"))
    sinks.append_new(changed, box, ["topic", "job_name", "alert_ref"])
    out = spark.read.parquet(box)
    assert out.count() == 2
    assert {r["message"] for r in out.collect()} == {"m"}


def _keep_largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merge_that_stops_before_its_last_step_changes_nothing(spark, scratch, monkeypatch):
    target = f"{scratch}/t"
    first = spark.createDataFrame([(i, 1) for i in range(50)], "k int, v int")
    sinks.merge_into(target, first, ["k"], _keep_largest, buckets=4)
    update = spark.createDataFrame([(i, 2) for i in range(0, 60, 2)], "k int, v int")

    def stop(df, base):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(sinks, "write_version", stop)
        with pytest.raises(RuntimeError):
            sinks.merge_into(target, update, ["k"], _keep_largest, buckets=4)
    assert sorted(sinks.read_merged(spark, target).collect()) == sorted(first.collect())
    sinks.merge_into(target, update, ["k"], _keep_largest, buckets=4)
    want = {i: 1 for i in range(50)} | {i: 2 for i in range(0, 60, 2)}
    assert dict(sinks.read_merged(spark, target).collect()) == want
    # the first merge's buckets and those of the stopped merge are no longer in use
    assert len(sinks.superseded_folders(spark, target)) == 8


def test_merge_with_another_bucket_count_keeps_one_row_a_key(spark, scratch):
    target = f"{scratch}/t"
    rows = spark.createDataFrame([(i, 1) for i in range(200)], "k int, v int")
    sinks.merge_into(target, rows, ["k"], _keep_largest, buckets=4)
    sinks.merge_into(target, rows.where("k = 7").withColumn("v", F.lit(9)), ["k"], _keep_largest, buckets=16)
    got = dict(sinks.read_merged(spark, target).collect())
    assert sinks.read_merged(spark, target).count() == len(got) == 200
    assert got[7] == 9


def test_merge_of_no_rows_leaves_an_empty_table(spark, scratch):
    target = f"{scratch}/t"
    assert not sinks.merge_table_exists(spark, target)
    sinks.merge_into(target, spark.createDataFrame([], "k int, v int"), ["k"], _keep_largest)
    assert sinks.read_merged(spark, target).collect() == []


def test_gradual_merges_write_a_row_only_a_few_times(spark, scratch):
    target, want = f"{scratch}/t", {}
    for n in range(8):
        # 20 new keys and one that every merge changes
        rows = {n * 20 + i: n for i in range(20)} | {0: n}
        sinks.merge_into(target, spark.createDataFrame(list(rows.items()), "k int, v int"), ["k"], _keep_largest, buckets=2, gradual=True)
        want |= rows
        got = sinks.read_merged(spark, target, _keep_largest).collect()
        assert len(got) == len(want) and dict(got) == want
        if n == 6:
            with pytest.raises(ValueError):
                sinks.read_merged(spark, target)
    # rewriting the whole table each time would take 720 rows
    assert spark.read.parquet(*glob.glob(f"{target}/data/*/*/*.parquet")).count() < 450

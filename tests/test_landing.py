import datetime as dt
import glob
import os
import uuid
from tidewater.sources import sinks


def test_snapshot_versions_never_overwrite(spark, scratch):
    base = f"{scratch}/snap"
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    p1 = sinks.write_version(a, base)
    p2 = sinks.write_version(b, base)
    assert p1 != p2
    assert [r.x for r in spark.read.parquet(p1).collect()] == [1]
    assert [r.x for r in sinks.read_current(spark, base).collect()] == [2]

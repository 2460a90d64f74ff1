"""Merging small files of lake folders without changing what readers see."""

import glob

from tidewater.plans import compaction
from tidewater.sources import sinks


def test_compaction_keeps_rows_and_runs_once(spark, scratch, monkeypatch):
    folder = f"{scratch}/srv/db/dbo/t"
    rows = spark.range(1000).selectExpr("id", "IF(id % 7 = 0, NULL, id) AS v")
    sinks.write_version(rows.repartition(12), folder)
    want = sorted(rows.collect(), key=repr)

    def stop_before_the_marker(df, base):
        unmarked = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        unmarked.parquet(f"{base}/version=0000000002")

    with monkeypatch.context() as m:
        m.setattr(sinks, "write_version", stop_before_the_marker)
        compaction.compact_folder(spark, folder)
    assert sinks.current_version(spark, folder).endswith("version=0000000001")
    assert sorted(sinks.read_current(spark, folder).collect(), key=repr) == want

    assert compaction.compact(spark, [folder, f"{scratch}/none"]) == [folder]
    assert sorted(sinks.read_current(spark, folder).collect(), key=repr) == want
    assert len(glob.glob(f"{sinks.current_version(spark, folder)}/*.parquet")) == 1
    assert compaction.compact(spark, [folder]) == []


def test_no_file_exceeds_the_limit(spark, scratch):
    folder = f"{scratch}/t"
    sinks.write_version(spark.range(20000).selectExpr("uuid() AS u").repartition(400), folder)
    assert compaction.compact_folder(spark, folder, max_file_kb=64)
    files = glob.glob(f"{sinks.current_version(spark, folder)}/*.parquet")
    assert all(len(open(f, "rb").read()) <= 64 * 1024 for f in files)
    assert sinks.read_current(spark, folder).count() == 20000

"""Inputs at the edge: missing indicators, reruns, empty lists, broken JSON and rows that grow."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import is_json_object
from tidewater.operators import bus
from tidewater.sources import sinks

FILE = "raw/srv01/messageA/dbo/tbl_bus/LOAD0000000%d.csv"
#: Made-up telemetry lines: a day without indicators, and one key delivered twice.
LINES = [
    (FILE % 1, 1, "5,2024-03-01 10:00:00,2024-03-01 10:00:01,2024-03-01 10:00:02,50.5,90.0,100,"),
    (FILE % 1, 2, "5,2024-03-02 10:00:00,2024-03-02 10:00:01,2024-03-02 10:00:02,40.5,90.0,100,1"),
    (FILE % 2, 1, "5,2024-03-02 10:00:00,2024-03-02 10:00:01,2024-03-02 10:00:03,41.5,90.0,100,1"),
]


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame(LINES, "file_path string, line_no bigint, line string").write.parquet(f"{scratch}/bus_csv.parquet")
    return scratch


def test_charging_share_is_null_without_indicators(spark, folder):
    rows = {str(r.day): r.charging_share for r in bus.daily_battery_summary(spark, folder).collect()}
    assert rows == {"2024-03-01": None, "2024-03-02": 1.0}


def test_no_manual_readings_leave_the_rows_alone(spark, folder):
    assert bus.append_manual_readings(spark, folder, rows=[]).count() == 3


def test_only_whole_json_objects_count(spark):
    texts = {
        '{"jobRun":{"state":"FAILED"}}': True, ' {"a": [1, {"b": null}]} ': True, "{}": True,
        '{"jobRun":{"state":"FAILED"}} junk': False, "{'jobRun':{'state':'FAILED'}}": False,
        '{"jobRun":{"state":"FAI': False, '{"a":1},{"b":2}': False, "[1]": False, "1": False, "": False, None: False,
    }
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in frame.select("t", is_json_object(F.col("t")).alias("ok")).collect()} == texts


def test_one_large_row_leaves_files_large_and_below_the_limit(spark, scratch):
    text = F.when(F.col("id") == 19999, F.expr("array_join(transform(sequence(1, 900), i -> uuid()), '')"))
    rows = spark.range(0, 40000, 1, 40).select("id", F.coalesce(text, F.expr("uuid()")).alias("text"), (F.col("id") % 2).alias("part"))
    sinks.write_landing(rows, f"{scratch}/landed", ["part"], max_file_kb=64)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{scratch}/landed/*/*.parquet")]
    assert max(sizes) <= 64 * 1024 and len(sizes) < 100
    back = spark.read.parquet(f"{scratch}/landed")
    assert back.select("id").distinct().count() == back.count() == 40000

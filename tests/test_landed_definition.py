"""Deriving a table definition from landed lines, and landing typed lines and rejects."""

from tidewater.operators import bus
from tidewater.operators.landed_definition import infer_definition

LINES = "file_path string, line_no bigint, line string"


def test_types_names_and_misfits(spark):
    # made-up lines: three columns, one line too short, one odd value in a hundred
    rows = [("f1", 0, "\ufefftracking_id, speed ,at")]
    rows += [("f1", i, f"{i}, {i}.5,2024-02-{i % 28 + 1:02d} 10:00:00.123") for i in range(1, 100)]
    rows += [("f2", 0, "tracking_id,other"), ("f2", 1, "n/a,,2024-02-30 10:00:00"), ("f2", 2, "7"), ("f2", 3, None)]
    got = [tuple(r) for r in infer_definition(spark.createDataFrame(rows, LINES)).orderBy("position").collect()]
    assert got == [
        (1, "tracking_id", "INT2", None, 0, 1),
        (2, "speed", "REAL4", None, 1, 0),
        (3, "at", "DATETIME", 3, 0, 1),
    ]


def test_limits_of_types(spark):
    line = "1,32767,32768,9223372036854775808,.5,.,2024-01-01 24:00:00,,TRUE,+5"
    got = infer_definition(spark.createDataFrame([("f", 1, line)], LINES)).orderBy("position").collect()
    assert [r.column_type for r in got] == [
        "BOOLEAN", "INT2", "INT8", "REAL4", "REAL4", "STRING", "STRING", "STRING", "BOOLEAN", "INT2"
    ]
    assert all(r.column_name is None for r in got)


def test_no_data_lines_give_no_definition(spark):
    assert infer_definition(spark.createDataFrame([("f", 0, "tracking_id,x")], LINES)).count() == 0


def test_rejects_are_kept_apart_with_their_text(spark, scratch):
    good = "5,2024-01-01 00:00:00,,,80.5,99,100,true"
    lines = spark.createDataFrame([("f", 1, good), ("f", 2, "5,never,,,1,1,1,1"), ("f", 3, "x")], LINES)
    landed = bus.land_typed(lines, f"{scratch}/bus")
    assert landed.count() == 3
    rejects = spark.read.parquet(f"{scratch}/bus/rejected=true").select("line_no", "line", "reject_reason")
    assert sorted(map(tuple, rejects.collect())) == [(2, "5,never,,,1,1,1,1", "gps_update"), (3, "x", "field_count")]
    assert bus.land_typed(lines.limit(0), f"{scratch}/none").count() == 0

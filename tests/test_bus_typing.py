import datetime as dt

from tidewater.operators import bus

# made-up landed lines covering the odd shapes the typed read must handle
LINES = [
    ("raw/s/d/dbo/tbl_bus/A.csv", 1, "\ufefftracking_id,gps_update,created_utc,modified_utc,traction_battery,battery_health,range,battery_charging_ind"),
    ("raw/s/d/dbo/tbl_bus/A.csv", 2, " 7 , 2024-03-01 10:00:00 , 2024-03-01 10:00:01.1234567 , 2024-03-01 10:00:02 , 55.5 , 90.25 , 12 , TRUE "),
    ("raw/s/d/dbo/tbl_bus/A.csv", 3, "8,2024-02-30 25:61:00,,,1,2,3,0"),
    ("raw/s/d/dbo/tbl_bus/A.csv", 4, "9,2024-03-01 10:00:00,,,1,2,40000,0"),
    ("raw/s/d/dbo/tbl_bus/A.csv", 5, "10,2024-03-01 10:00:00,,,1,2,3,maybe"),
    ("raw/s/d/dbo/tbl_bus/A.csv", 6, "11,2024-03-01 10:00:00,,,1,2,3"),
    ("raw/s/d/dbo/tbl_bus/A.csv", 7, "12,2024-03-01 10:00:00,,,1,2,3,1,x"),
    ("raw/s/d/dbo/tbl_bus/A.csv", 8, ",,2024-03-01 10:00:00.5,,,,,"),
    ("raw/s/d/dbo/tbl_bus/A.csv", 9, "13,2024-03-01 10:00:60,,,1,2,3,1"),
]


def _typed(spark):
    df = spark.createDataFrame(LINES, "file_path string, line_no bigint, line string")
    return {r["line_no"]: r for r in bus.typed_lines(df).collect()}


def test_header_gives_no_row(spark):
    assert 1 not in _typed(spark)


def test_trimmed_fields_and_fraction_truncated(spark):
    r = _typed(spark)[2]
    assert r["reject_reason"] is None
    assert r["tracking_id"] == 7
    assert r["created_utc"] == dt.datetime(2024, 3, 1, 10, 0, 1, 123000)
    assert r["battery_charging_ind"] is True
    assert r["range"] == 12


def test_reject_reasons_name_first_bad_column(spark):
    t = _typed(spark)
    assert t[3]["reject_reason"] == "gps_update"
    assert t[4]["reject_reason"] == "range"
    assert t[5]["reject_reason"] == "battery_charging_ind"
    assert t[6]["reject_reason"] == "field_count"
    assert t[7]["reject_reason"] == "field_count"
    assert t[9]["reject_reason"] == "gps_update"
    assert t[3]["tracking_id"] is None


def test_nulls_alone_never_reject(spark):
    r = _typed(spark)[8]
    assert r["reject_reason"] is None
    assert r["tracking_id"] is None
    assert r["created_utc"] == dt.datetime(2024, 3, 1, 10, 0, 0, 500000)


def test_raw_fields_keep_blanks_and_bom(spark):
    df = spark.createDataFrame(LINES[:2], "file_path string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in bus.raw_fields(df).collect()}
    assert rows[1]["c0"] == "\ufefftracking_id"
    assert rows[2]["c0"] == " 7 "


def test_append_rows_keeps_schema_and_duplicates(spark):
    df = spark.createDataFrame(LINES[1:3], "file_path string, line_no bigint, line string")
    typed = bus.valid_rows(df).select(*bus.BUS_NAMES)
    out = bus.append_rows(typed, bus.MANUAL_READINGS + bus.MANUAL_READINGS[:1])
    assert out.schema == typed.schema
    assert out.count() == typed.count() + 3


def test_latest_version_prefers_modified_then_path(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), None, None, 1.0, 1.0, 1, True, "a", 1),
        (1, dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 2), 2.0, 1.0, 1, True, "a", 2),
        (1, dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 2), 3.0, 1.0, 1, True, "b", 1),
        (2, dt.datetime(2024, 1, 1), None, None, 4.0, 1.0, 1, True, "a", 1),
        (2, dt.datetime(2024, 1, 1), None, None, 5.0, 1.0, 1, True, "a", 3),
    ]
    schema = ", ".join([f"{n} {t}" for n, t in bus.BUS_COLUMNS] + ["file_path string", "line_no bigint"])
    df = spark.createDataFrame(rows, schema)
    got = {r["tracking_id"]: r["traction_battery"] for r in bus.latest_version(df).collect()}
    assert got == {1: 3.0, 2: 5.0}


def test_time_arithmetic_ignores_the_session_zone(spark):
    from pyspark.sql import functions as F

    from tidewater.functions import text

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # the night clocks jump in New York: wall-clock times must still be one hour apart
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 01:30:00' a, timestamp_ntz'2024-03-10 02:30:00' b")
        row = df.select(
            text.seconds_between(F.col("a"), F.col("b")).alias("d"),
            text.floor_ntz(F.col("b"), 3600).alias("h"),
            text.from_epoch_micros(text.epoch_micros(F.col("b"))).alias("back"),
        ).first()
        assert row["d"] == 3600.0
        assert row["h"] == dt.datetime(2024, 3, 10, 2, 0)
        assert row["back"] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

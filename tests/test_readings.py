"""Readings joined with the arrival of their files and with the state of their vehicle."""

import datetime as dt
import re

from tidewater.operators import bus


def _t(hour, day=5):
    return dt.datetime(2024, 3, day, hour)


def test_landing_delay_uses_the_first_arrival(spark):
    readings = spark.createDataFrame(
        [("p/a.csv", _t(1)), ("p/a.csv", _t(1)), ("p/a.csv", _t(5)), ("p/b.csv", _t(1)), ("q/c.csv", _t(1))],
        "file_path string, gps_update timestamp_ntz",
    )
    arrivals = spark.createDataFrame(
        [("p/a.csv", _t(9)), ("p/a.csv", _t(4)), ("P/b.csv", _t(4))], "file_path string, landed_at timestamp_ntz"
    )
    got = {r["table_path"]: tuple(r)[1:] for r in bus.landing_delays(readings, arrivals).collect()}
    # one reading is stamped after its file landed
    assert got == {"p": (4, 1, 10800.0, 10800.0, 10800.0), "q": (1, 1, None, None, None)}


def test_delay_percentiles_are_close_in_rank(spark):
    rows = spark.range(5000).selectExpr(
        "'p/a.csv' AS file_path", "timestampadd(SECOND, -CAST(id * id % 99991 AS INT), TIMESTAMP_NTZ'2024-03-05 00:00:00') AS gps_update"
    )
    arrivals = spark.createDataFrame([("p/a.csv", _t(0))], "file_path string, landed_at timestamp_ntz")
    r = bus.landing_delays(rows, arrivals).first()
    delays = sorted(i * i % 99991 for i in range(5000))
    for p, name in ((0.5, "p50_delay_seconds"), (0.95, "p95_delay_seconds")):
        assert r[name] in delays[int(5000 * p) - 50 : int(5000 * p) + 50]
    assert r["max_delay_seconds"] == delays[-1]

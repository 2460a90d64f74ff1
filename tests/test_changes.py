import datetime as dt

from tidewater.operators import sequence

SNAP = [
    (1, "VIN1", "FL-1", "m1", "active", 100, dt.datetime(2024, 1, 1)),
    (2, "VIN2", "FL-2", "m2", "active", 200, dt.datetime(2024, 1, 1)),
]
# made-up captured changes, out of seq order, with a copy and a delete of a missing key
CHANGES = [
    (1, "U", 20, dt.datetime(2024, 3, 2), "FL-9", "reserve", 150),
    (1, "U", 10, dt.datetime(2024, 3, 1), "FL-5", "active", 120),
    (2, "D", 15, dt.datetime(2024, 3, 1), None, None, None),
    (3, "I", 30, dt.datetime(2024, 3, 3), "FL-3", "active", None),
    (3, "I", 30, dt.datetime(2024, 3, 3), "FL-3", "active", None),
    (4, "D", 12, dt.datetime(2024, 3, 1), None, None, None),
]


def test_latest_status_lists_jobs_without_runs(spark):
    from tidewater.operators import job_runs

    runs = spark.createDataFrame(
        [("r1", "a", dt.datetime(2024, 3, 1), "FAILED"), ("r2", "a", dt.datetime(2024, 3, 1), "SUCCEEDED"),
         ("r3", "b", dt.datetime(2024, 3, 2), "TIMEOUT")],
        "run_id string, job_name string, started_on timestamp_ntz, state string",
    )
    jobs = spark.createDataFrame([("a",), ("b",), ("c",)], "job_name string")
    out = {r["job_name"]: (r["run_id"], r["outcome"]) for r in job_runs.newest_runs(runs, jobs).collect()}
    assert out == {"a": ("r2", "success"), "b": ("r3", "in_progress"), "c": (None, "not_found")}

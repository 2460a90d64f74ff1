"""Reports on runs, notices and landed lines, against results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import bus, job_runs, sequence

RUNS = (
    "run_id string, job_name string, batch_id bigint, server string, database_name string, table_name string, "
    "attempt int, started_on timestamp_ntz, completed_on timestamp_ntz, state string, error_message string"
)


def at(minute, day=5):
    return dt.datetime(2024, 3, day, 12) + dt.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """A folder with a made-up run history: two batches on two servers."""
    rows = [
        # a task that succeeds at its third attempt, started again while the second one runs
        ("a1", "bus", 1, "s1", "d", "bus", 1, at(0), at(5), "FAILED", "Timeout after 30 s on node7"),
        ("a2", "bus", 1, "s1", "d", "bus", 2, at(6), at(20), "TIMEOUT", "Timeout after 45 s on node12 "),
        ("a3", "bus", 1, "s1", "d", "bus", 3, at(10), at(30), "SUCCEEDED", None),
        # the only success comes one attempt too late
        ("b3", "trips", 1, "s2", "d", "trips", 3, at(0), at(9), "ERROR", "No space left"),
        ("b4", "trips", 1, "s2", "d", "trips", 4, at(9), at(12), "SUCCEEDED", None),
        # states compare exactly, and one run has not ended
        ("c1", "tyres", 2, "s2", "d", "tyres", 1, at(0, 6), at(3, 6), "Succeeded", None),
        ("d1", "bus", 2, "s1", "d", "bus", 1, at(0, 6), None, "RUNNING", None),
        ("e1", "gates", 2, "s1", "d", "gates", 1, at(10, 6), at(11, 6), "SUCCEEDED", None),
    ]
    folder = str(tmp_path_factory.mktemp("runs"))
    spark.createDataFrame(rows, RUNS).write.parquet(f"{folder}/job_runs.parquet")
    return folder


def found(report, *columns):
    return sorted((tuple(r[c] for c in columns) for r in report.collect()), key=repr)


def test_success_counts_within_three_attempts_only(spark, runs):
    batches = found(job_runs.export_batch_outcome(spark, runs), "batch_id", "tasks", "tasks_succeeded", "succeeded")
    assert batches == [(1, 2, 1, False), (2, 3, 1, False)]
    servers = job_runs.server_export_health(spark, runs)
    assert found(servers, "server", "tasks", "tasks_succeeded", "attempts", "failed_batches") == [("s1", 3, 2, 5, 1), ("s2", 2, 0, 2, 2)]


def test_failure_rate_leaves_out_unfinished_runs(spark, runs):
    days = found(job_runs.job_daily_failure_rate(spark, runs), "job_name", "day", "runs", "succeeded", "failed", "unfinished", "failure_rate")
    assert days == [
        ("bus", dt.date(2024, 3, 5), 3, 1, 2, 0, 2 / 3), ("bus", dt.date(2024, 3, 6), 1, 0, 0, 1, None),
        ("gates", dt.date(2024, 3, 6), 1, 1, 0, 0, 0.0), ("trips", dt.date(2024, 3, 5), 2, 1, 1, 0, 0.5),
        ("tyres", dt.date(2024, 3, 6), 1, 0, 0, 1, None),
    ]


def test_errors_differ_by_more_than_numbers(spark, runs):
    signatures = found(job_runs.error_signatures(spark, runs), "signature", "runs", "jobs", "first_seen", "last_seen")
    assert signatures == [("No space left", 1, 1, at(0), at(0)), ("Timeout after # s on node#", 2, 1, at(0), at(6))]


def test_a_run_is_stuck_after_more_than_the_timeout(spark, runs):
    assert found(job_runs.stuck_runs(spark, runs), "run_id") == []  # exactly ten minutes
    late = job_runs.stuck_runs(spark, runs, timeout_minutes=9)
    assert found(late, "run_id", "minutes_running") == [("d1", 10)]


def test_overlap_counts_runs_of_the_same_job(spark, runs):
    assert found(job_runs.job_run_overlap(spark, runs), "run_id", "open_runs") == [("a3", 2)]


def test_makespan_is_open_while_a_run_is(spark, runs):
    spans = found(job_runs.server_batch_makespan(spark, runs), "server", "batch_id", "runs", "tasks", "makespan_seconds")
    assert spans == [("s1", 1, 3, 1, 1800.0), ("s1", 2, 2, 2, None), ("s2", 1, 2, 1, 720.0), ("s2", 2, 1, 1, 180.0)]


@pytest.fixture(scope="module")
def notified(spark, tmp_path_factory):
    """A folder with made-up notices: (job, state, message id, minute)."""
    sent = [
        ("bus", "FAILED", "m1", 0), ("bus", "FAILED", "m1", 0), ("bus", "FAILED", "m2", 10), ("bus", "FAILED", "m3", 40),
        ("trips", "FAILED", "m4", 5), ("gates", "FAILED", "m5", 6), ("gates", "failed", "m6", 7), ("tyres", "SUCCEEDED", "m7", 8),
    ]
    rows = []
    for seq, (job, state, message, minute) in enumerate(sent):
        text = json.dumps({"time": at(minute).isoformat() + "Z", "detail": {"jobName": job, "state": state, "jobRunId": f"r{seq}"}})
        rows.append((seq, at(minute), [{"Sns": {"MessageId": message, "Timestamp": "", "Message": text}}]))
    schema = "seq bigint, ts timestamp_ntz, records array<struct<Sns struct<MessageId string, Timestamp string, Message string>>>"
    folder = str(tmp_path_factory.mktemp("notices"))
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/job_notices.parquet")
    return folder


def test_redelivered_lines_compare_as_exact_text(spark, tmp_path):
    path = "raw/srv01/messageA/dbo/%s/LOAD0000000%d.csv"
    rows = [
        (path % ("tbl_bus", 1), 1, "5,x"), (path % ("tbl_bus", 1), 2, "5,x"), (path % ("tbl_bus", 2), 1, "5,x"),
        (path % ("tbl_bus", 2), 2, "5,X"), (path % ("tbl_bus", 2), 3, "5, x"), (path % ("tbl_trips", 1), 1, "5,x"),
    ]
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(f"{tmp_path}/bus_csv.parquet")
    lines = found(bus.redelivered_lines(spark, str(tmp_path)), "line", "copies", "files", "first_file", "last_file")
    assert lines == [("5,x", 3, 2, path % ("tbl_bus", 1), path % ("tbl_bus", 2))]


def test_charging_sessions_split_only_vehicles_with_many_readings(spark, tmp_path, monkeypatch):
    def reading(vehicle, when, battery, charging):
        return f"{vehicle},{when},{when}.000,{when}.000,{battery},90,100,{charging}"

    # every six hours for ten days, charging over midnight: five readings on, three off
    lines = [reading(1, at(360 * n), n, int(n % 8 < 5)) for n in range(40)]
    # one session over several days and a reading without an indicator, then two single ones
    lines += [reading(2, at(0, day), day, on) for day, on in ((1, 1), (3, ""), (4, 1), (9, 1), (10, 0), (12, 1), (13, 0), (20, 1))]
    lines += lines[-1:]
    rows = [("raw/dbo/tbl_bus/LOAD00000001.csv", n, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string").write.parquet(f"{tmp_path}/bus_csv.parquet")
    scanned, lag = [], sequence.keyed_lag
    monkeypatch.setattr(sequence, "keyed_lag", lambda df, *args: scanned.append(df) or lag(df, *args))
    monkeypatch.setattr(sequence, "MOST_SPREAD", 3)
    sessions = found(
        bus.charging_sessions(spark, str(tmp_path)),
        "tracking_id", "session_start", "session_end", "readings", "battery_start", "battery_end",
    )
    assert sorted(sessions) == [(1, at(360 * n), at(360 * (n + 4)), 5, n, n + 4) for n in range(0, 40, 8)] + [
        (2, at(0, 1), at(0, 9), 3, 1, 9), (2, at(0, 12), at(0, 12), 1, 12, 12), (2, at(0, 20), at(0, 20), 1, 20, 20)
    ]
    buckets = scanned[0].groupBy("tracking_id").agg(F.count_distinct("_bucket").alias("n")).collect()
    assert {r["tracking_id"]: r["n"] for r in buckets} == {1: 11, 2: 1}

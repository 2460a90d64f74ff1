import base64
import datetime as dt
import gzip
import json

from tidewater.operators import containers, series


def _b64(doc) -> str:
    return base64.b64encode(json.dumps(doc).encode()).decode()


def _event(i, message):
    return {"id": f"e{i}", "timestamp": 1709253550254 + i, "message": message}


def _msg(**kw):
    return json.dumps({"Type": "Container", "ContainerId": "c1", **kw})


def test_container_points_and_rejects(spark):
    # made-up log deliveries covering every decoding and qualifying rule
    good = _b64({"logEvents": [
        _event(1, _msg(MemoryUtilized=256, MemoryReserved=512)),
        _event(2, _msg(MemoryUtilized=768, MemoryReserved=512)),
        _event(3, _msg(MemoryUtilized=0, MemoryReserved=512)),
        _event(4, _msg(MemoryUtilized=256, MemoryReserved=0)),
        _event(5, _msg(MemoryReserved=512)),
        _event(6, _msg(MemoryUtilized="610", MemoryReserved=1024)),
        _event(7, _msg(MemoryUtilized=-7, MemoryReserved=25)),
        _event(8, "Memory sample unavailable"),
        _event(9, json.dumps({"Type": "Task", "MemoryUtilized": 7, "MemoryReserved": 25})),
    ]})
    zipped = base64.b64encode(gzip.compress(b'{"logEvents": []}')).decode()
    rows = [
        (dt.datetime(2024, 3, 1, 0, 0, 0), {"data": [good, "!!not-base64%%", zipped]}),
        (dt.datetime(2024, 3, 1, 0, 5, 0), {"data": [good]}),  # repeated delivery
        (dt.datetime(2024, 3, 1, 0, 6, 0), None),
    ]
    logs = spark.createDataFrame(rows, "ts timestamp_ntz, awslogs struct<data array<string>>")
    ev = containers.decode_container_events(logs).collect()
    reasons = sorted(str(r["reject_reason"]) for r in ev)
    assert reasons.count("bad_base64") == 1
    assert reasons.count("bad_payload") == 1
    assert reasons.count("bad_message") == 2
    pts = {r["event_id"]: r for r in containers.metric_points(containers.decode_container_events(logs)).collect()}
    assert set(pts) == {"e1", "e2", "e7", "e9"}
    assert pts["e1"]["value"] == 50.0
    assert pts["e2"]["value"] == 150.0
    assert pts["e7"]["value"] == (-7 / 25) * 100
    assert pts["e9"]["container_id"] is None
    assert pts["e1"]["ts"] == dt.datetime(2024, 3, 1, 0, 0, 0)
    assert pts["e1"]["event_time"] == dt.datetime(2024, 3, 1, 0, 39, 10, 255000)


def test_label_parse_rules(spark):
    df = spark.createDataFrame([
        ("__name__ - m, a - 1 - 2, b - x",),
        ("b - x, __name__ - m, a - 1 - 2",),
        ("__name__ - m, a - 1, a - 2",),
        ("__name__ - m, broken",),
    ], "series string")
    out = {r["series"]: r for r in series.parse_labels(df).collect()}
    first = out["__name__ - m, a - 1 - 2, b - x"]
    assert first["valid"] and first["metric"] == "m" and first["labels"]["a"] == "1 - 2"
    assert first["labels"] == out["b - x, __name__ - m, a - 1 - 2"]["labels"]
    assert not out["__name__ - m, a - 1, a - 2"]["valid"]
    assert out["__name__ - m, broken"]["labels"] is None
    assert out["__name__ - m, broken"]["label_count"] == 2


def test_ratio_of_averages_not_average_of_ratios(spark):
    ns = "Namespace - ECS/ContainerInsights"
    t = dt.datetime(2024, 3, 1, 0, 4, 0)
    rows = [
        (f"MetricName - MemoryUtilized, {ns}, q - 0", t, 9.0),
        (f"MetricName - MemoryUtilized, {ns}, q - 1", t, 10.0),
        (f"MetricName - MemoryReserved, {ns}, q - 0", t, 10.0),
        (f"{ns}, MetricName - MemoryReserved, q - 1", t, 90.0),
        ("MetricName - MemoryReserved, Namespace - Other, q - 2", t, 1.0),
    ]
    samples = spark.createDataFrame(rows, "series string, ts timestamp_ntz, value double")
    out = series.utilization_ratio(series.selected(samples), []).collect()
    assert len(out) == 1
    assert out[0]["eval_ts"] == dt.datetime(2024, 3, 1, 0, 5, 0)
    assert abs(out[0]["utilization_pct"] - 19.0) < 1e-12


def test_memory_trend_against_brute_force(spark, data_dir):
    from fractions import Fraction

    root = f"{data_dir}/sf0.001"
    got = {(r["container_id"], r["day"]): r for r in containers.container_memory_trend(spark, root).collect()}
    pts = containers.container_points(spark, root).where("container_id IS NOT NULL").collect()
    groups = {}
    for p in pts:
        groups.setdefault((p["container_id"], p["event_time"].date()), []).append(p)
    assert set(got) == set(groups)
    hour = dt.timedelta(hours=1)
    for k, ps in groups.items():
        # exact least squares in rational arithmetic
        xs = [Fraction((p["event_time"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1), hour // dt.timedelta(microseconds=1)) for p in ps]
        ys = [Fraction(p["value"]) for p in ps]
        n = len(xs)
        mx, my = sum(xs) / n, sum(ys) / n
        sxx = sum((x - mx) ** 2 for x in xs)
        assert got[k]["points"] == n
        assert abs(got[k]["mean_pct"] - float(my)) < 1e-9
        if sxx == 0:
            assert got[k]["slope_pct_per_hour"] is None
        else:
            want = float(sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx)
            assert abs(got[k]["slope_pct_per_hour"] - want) <= 1e-8 * max(1.0, abs(want))

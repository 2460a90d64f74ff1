"""Approximate queries against exact brute force, within their stated error."""

import math
import os
from collections import defaultdict

import pytest

from tidewater.operators import containers, job_runs
from tidewater.session import read_table


def _rank_ok(values, got, q):
    """``got`` is a value whose rank among the sorted values is within 0.01 n (at least 1) of q n."""
    xs = sorted(values)
    n = len(xs)
    tol = max(1.0, 0.01 * n)
    target = q * n
    ranks = [i + 1 for i, x in enumerate(xs) if x == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_run_duration_percentiles(spark, root):
    got = {r["job_name"]: r for r in job_runs.job_run_duration_percentiles(spark, root).collect()}
    runs = read_table(spark, root, "job_runs").where("completed_on IS NOT NULL").collect()
    per = defaultdict(list)
    for r in runs:
        per[r["job_name"]].append((r["completed_on"] - r["started_on"]).total_seconds())
    assert set(got) == set(per)
    for job, vals in per.items():
        g = got[job]
        assert g["runs"] == len(vals) and g["max_seconds"] == max(vals)
        assert _rank_ok(vals, g["p50_seconds"], 0.5) and _rank_ok(vals, g["p95_seconds"], 0.95)


def test_container_hourly_percentiles(spark, root):
    got = {(r["container_id"], r["hour"]): r for r in containers.container_memory_hourly_percentiles(spark, root).collect()}
    pts = containers.container_points(spark, root).where("container_id IS NOT NULL").collect()
    per = defaultdict(list)
    for p in pts:
        per[(p["container_id"], p["event_time"].replace(minute=0, second=0, microsecond=0))].append(p["value"])
    assert set(got) == set(per)
    for k, vals in per.items():
        g = got[k]
        assert g["points"] == len(vals) and g["max_pct"] == max(vals)
        assert _rank_ok(vals, g["p50_pct"], 0.5) and _rank_ok(vals, g["p95_pct"], 0.95)

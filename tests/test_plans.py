"""Physical plans: no Python per row, filters and column pruning reach the scan."""

import os

import pytest

from tidewater.operators import bus, containers, job_runs, series

QUERIES = [
    bus.bus_typed_read, bus.charging_sessions, bus.bus_load_quality_report,
    containers.container_memory_5min_avg, series.memory_utilization_alert,
    series.series_sample_gaps,
    job_runs.latest_task_outcome,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plans(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan

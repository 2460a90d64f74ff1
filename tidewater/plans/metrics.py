"""Metric dataflows: container memory-utilization points into a metric table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import containers
from tidewater.session import cut_lineage, read_table, run_dir
from tidewater.sources import sinks


def publish_points(logs: DataFrame, metrics: str, rejects: str) -> None:
    """Append new metric points (by event id) to ``metrics`` and write rejects aside."""
    # decoded once, for the rejects and for the points
    ev = cut_lineage(containers.decode_container_events(logs).where(
        F.col("reject_reason").isNotNull() | containers.qualifies()
    ))
    ev.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(rejects)
    points = containers.metric_points(ev).withColumn(
        "dimensions", F.create_map(F.lit("ContainerId"), F.col("container_id"))
    )
    sinks.append_new(points, metrics, ["event_id"])


def container_memory_metrics(spark: SparkSession, root: str, metrics: str | None = None) -> DataFrame:
    """Memory-utilization points of every container event, appended to the metric table."""
    work = run_dir(spark, "container_memory_metrics")
    metrics = metrics or f"{work}/metrics"
    publish_points(read_table(spark, root, "container_logs"), metrics, f"{work}/rejects")
    return spark.read.parquet(metrics).select(
        "event_id", "ts", "event_time", "container_id", "namespace", "metric_name", "unit", "value"
    )

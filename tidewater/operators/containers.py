"""Container performance logs: decoding, memory-utilization metrics and reports.

A delivery holds base64 text of JSON documents, each with ``logEvents`` whose
``message`` is JSON again.  Decoding is ``posexplode`` + ``try_to_binary`` +
``from_json`` twice, all built-in expressions; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators import sequence
from tidewater.session import cut_lineage, read_table

#: Constant fields of every emitted metric point.
NAMESPACE = "MyCustomNamespace"
METRIC_NAME = "MemoryUtilizationPercentage"
UNIT = "Percent"

EVENT_TYPE = "struct<id: string, timestamp: bigint, message: string>"
PAYLOAD_SCHEMA = f"logEvents array<{EVENT_TYPE}>"
MESSAGE_SCHEMA = (
    "Type string, ContainerId string, ClusterName string, "
    "MemoryUtilized double, MemoryReserved double"
)
#: JSON numbers only: a quoted number or a quoted NaN is not a number.
_STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}


def decode_container_events(logs: DataFrame) -> DataFrame:
    """One row per log event of every delivery element, or one reject row per bad element.

    ``reject_reason`` is 'bad_base64', 'bad_payload' (decodes, but not to a JSON
    object: compressed payloads included) or 'bad_message' (the event's message is
    not a JSON object).  Repeated deliveries give repeated rows.
    """
    el = logs.select("ts", F.posexplode("awslogs.data").alias("element_no", "data"))
    raw = F.try_to_binary(F.col("data"), F.lit("base64"))
    doc = raw.cast("string")
    el = el.select(
        "ts",
        F.col("element_no").cast("int").alias("element_no"),
        raw.isNull().alias("_bad64"),
        F.when(raw.isNotNull(), text.is_json_object(doc)).alias("_obj"),
        F.from_json(doc, PAYLOAD_SCHEMA).alias("_p"),
    )
    # a bad element passes through the explode as one null event that carries its reason
    rejected = ~F.coalesce(F.col("_obj"), F.lit(False))
    events = F.col("_p.logEvents")
    ev = el.select(
        "ts", "element_no",
        F.when(F.col("_bad64"), F.lit("bad_base64")).when(rejected, F.lit("bad_payload")).alias("_reason"),
        F.explode(F.when(rejected, F.array(F.lit(None).cast(EVENT_TYPE))).otherwise(events)).alias("e"),
    )
    msg = F.col("e.message")
    m = F.from_json(msg, MESSAGE_SCHEMA, _STRICT_NUMBERS)
    ev = ev.select(
        "ts", "element_no", "_reason",
        F.col("e.id").alias("event_id"),
        text.epoch_millis(F.col("e.timestamp")).alias("event_time"),
        text.is_json_object(msg).alias("_mobj"),
        m.alias("_m"),
    )
    ok = F.col("_mobj")

    def field(name: str) -> Column:
        return F.when(ok, F.col(f"_m.{name}"))

    return text.fence(ev.select(
        "ts", "element_no", "event_id", "event_time",
        field("ContainerId").alias("container_id"),
        field("Type").alias("type"),
        field("ClusterName").alias("cluster_name"),
        field("MemoryUtilized").alias("memory_utilized"),
        field("MemoryReserved").alias("memory_reserved"),
        F.coalesce("_reason", F.when(~ok, F.lit("bad_message"))).alias("reject_reason"),
    ))


def qualifies() -> Column:
    """An event yields a metric point when both memory figures are non-zero numbers."""
    u, r = F.col("memory_utilized"), F.col("memory_reserved")
    return (
        F.col("reject_reason").isNull()
        & u.isNotNull() & r.isNotNull() & (u != 0) & (r != 0)
    )


def metric_points(events: DataFrame) -> DataFrame:
    """One memory-utilization point per event id (earliest delivery) of decoded events, as a metric row."""
    first = events.where(qualifies()).groupBy("event_id").agg(
        F.min(
            F.struct("ts", "element_no", "event_time", "container_id", "memory_utilized", "memory_reserved")
        ).alias("f")
    )
    value = F.col("f.memory_utilized") / F.col("f.memory_reserved") * F.lit(100.0)
    return first.select(
        "event_id",
        F.col("f.ts").alias("ts"),
        F.col("f.event_time").alias("event_time"),
        F.col("f.container_id").alias("container_id"),
        F.lit(NAMESPACE).alias("namespace"),
        F.lit(METRIC_NAME).alias("metric_name"),
        F.lit(UNIT).alias("unit"),
        value.alias("value"),
    )


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "container_logs")


def decoded_container_events(spark: SparkSession, root: str) -> DataFrame:
    """Every log event (or undecodable element) of every delivery, flattened."""
    return decode_container_events(_logs(spark, root)).select(
        "ts", "element_no", "event_id", "event_time", "container_id", "type",
        "cluster_name", "memory_utilized", "memory_reserved", "reject_reason",
    )


def container_points(spark: SparkSession, root: str) -> DataFrame:
    """Memory-utilization metric points, one per event id."""
    return metric_points(decode_container_events(_logs(spark, root)))


def _with_container(spark: SparkSession, root: str) -> DataFrame:
    return container_points(spark, root).where(F.col("container_id").isNotNull())


def container_memory_5min_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per container and five-minute window of event time: points, mean and max."""
    pts = _with_container(spark, root)
    out = pts.groupBy("container_id", F.window("event_time", "300 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("value").alias("avg_pct"),
        F.max("value").alias("max_pct"),
    )
    return out.select("container_id", F.col("w.start").alias("window_start"), "points", "avg_pct", "max_pct")


def container_memory_hourly_percentiles(
    spark: SparkSession, root: str, accuracy: int = 10000
) -> DataFrame:
    """Per container and hour: points, max and approximate p50/p95 utilization."""
    pts = _with_container(spark, root)
    out = pts.groupBy("container_id", text.floor_ntz(F.col("event_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("points"),
        F.max("value").alias("max_pct"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"),
    )
    return out.select(
        "container_id", "hour", "points", "max_pct",
        F.col("_q")[0].alias("p50_pct"), F.col("_q")[1].alias("p95_pct"),
    )


def sustained_memory_pressure(
    spark: SparkSession,
    root: str,
    threshold: float = 80.0,
    min_points: int = 3,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Episodes of at least ``min_points`` consecutive points above ``threshold``."""
    # the scans below read their input several times; decode it once
    pts = cut_lineage(_with_container(spark, root).select("container_id", "event_time", "event_id", "value"))
    pts = pts.withColumn(
        "_b", sequence.time_bucket(F.col("event_time"), bucket_seconds)
    )
    pts = pts.withColumn("_hot", F.col("value") > F.lit(threshold))
    order = ["event_time", "event_id"]
    pts = sequence.keyed_lag(pts, ["container_id"], order, "_b", {"_hot": "_prev_hot"})
    pts = pts.withColumn(
        "_start", (F.col("_hot") & ~F.coalesce(F.col("_prev_hot"), F.lit(False))).cast("int")
    )
    pts = sequence.keyed_running_sum(pts, ["container_id"], order, "_b", "_start", "_episode")
    ep = pts.where("_hot").groupBy("container_id", "_episode").agg(
        F.min(F.struct("event_time", "event_id")).alias("_first"),
        F.max(F.struct("event_time", "event_id")).alias("_last"),
        F.count(F.lit(1)).alias("points"),
        F.max("value").alias("max_pct"),
    )
    return ep.where(F.col("points") >= min_points).select(
        "container_id",
        F.col("_first.event_time").alias("start_time"),
        F.col("_last.event_time").alias("end_time"),
        "points",
        "max_pct",
    )


def container_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and reason: undecodable elements and events, and events without a metric."""
    ev = decode_container_events(_logs(spark, root))
    reason = F.coalesce(
        F.col("reject_reason"), F.when(~qualifies(), F.lit("no_metric"))
    )
    return (
        ev.select(F.to_date("ts").alias("day"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("day", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def container_memory_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per container and day: points, mean utilization and its least-squares slope
    in percentage points per hour (null when all points share one time), to spot
    containers whose memory keeps growing."""
    pts = _with_container(spark, root)
    # hours since the day's midnight: the same slope as hours since the epoch,
    # without cancellation between large, nearly equal numbers
    day_us = text.epoch_micros(F.col("event_time")) - text.epoch_micros(text.floor_ntz(F.col("event_time"), 86400))
    hours = day_us.cast("double") / F.lit(3.6e9)
    return pts.groupBy("container_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("value").alias("mean_pct"),
        F.regr_slope(F.col("value"), hours).alias("slope_pct_per_hour"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')"

#: Decoded container events (``decoded``) and their qualifying metric points (``points``).
CONTAINER_EVENTS_CTE = f"""
env AS (SELECT ts, awslogs.data AS data FROM container_logs WHERE awslogs IS NOT NULL AND len(awslogs.data) > 0),
el AS (SELECT ts, unnest(data) AS d, unnest(generate_series(0, len(data) - 1)) AS element_no FROM env),
dec AS (SELECT ts, element_no::INTEGER AS element_no, try(from_base64(d)) AS raw FROM el),
doc AS (SELECT *, try(decode(raw)) AS txt FROM dec),
cls AS (SELECT *, CASE WHEN txt IS NULL THEN false WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS obj
        FROM doc),
bad AS (SELECT ts, element_no, CASE WHEN raw IS NULL THEN 'bad_base64' ELSE 'bad_payload' END AS reject_reason
        FROM cls WHERE NOT obj),
evs AS (
  SELECT ts, element_no,
         unnest(from_json(json_extract(txt, '$.logEvents'), '[{{"id": "VARCHAR", "timestamp": "BIGINT", "message": "VARCHAR"}}]')) AS e
  FROM cls WHERE obj),
ev0 AS (
  SELECT ts, element_no, e.id AS event_id, make_timestamp(e.timestamp * 1000) AS event_time, e.message AS msg,
         CASE WHEN e.message IS NULL THEN false WHEN json_valid(e.message) THEN json_type(e.message) = 'OBJECT' ELSE false END AS mobj
  FROM evs),
ev AS (SELECT *, CASE WHEN mobj THEN msg END AS m FROM ev0),
decoded AS (
  SELECT ts, element_no, event_id, event_time,
    CASE WHEN mobj THEN json_extract_string(m, '$.ContainerId') END AS container_id,
    CASE WHEN mobj THEN json_extract_string(m, '$.Type') END AS type,
    CASE WHEN mobj THEN json_extract_string(m, '$.ClusterName') END AS cluster_name,
    CASE WHEN mobj AND json_type(m, '$.MemoryUtilized') IN {_NUMBER_TYPES} THEN json_extract(m, '$.MemoryUtilized')::DOUBLE END AS memory_utilized,
    CASE WHEN mobj AND json_type(m, '$.MemoryReserved') IN {_NUMBER_TYPES} THEN json_extract(m, '$.MemoryReserved')::DOUBLE END AS memory_reserved,
    CASE WHEN NOT mobj THEN 'bad_message' END AS reject_reason
  FROM ev
  UNION ALL
  SELECT ts, element_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL, reject_reason FROM bad),
points AS (
  SELECT event_id, ts, event_time, container_id, 'MyCustomNamespace' AS namespace,
         'MemoryUtilizationPercentage' AS metric_name, 'Percent' AS unit,
         memory_utilized / memory_reserved * 100 AS value
  FROM decoded
  WHERE reject_reason IS NULL AND memory_utilized IS NOT NULL AND memory_reserved IS NOT NULL
    AND memory_utilized <> 0 AND memory_reserved <> 0
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, element_no, event_time NULLS FIRST,
                             container_id NULLS FIRST, memory_utilized, memory_reserved) = 1)
"""

DECODED_CONTAINER_EVENTS_SQL = "WITH" + CONTAINER_EVENTS_CTE + "SELECT * FROM decoded"

CONTAINER_MEMORY_METRICS_SQL = "WITH" + CONTAINER_EVENTS_CTE + "SELECT * FROM points"

CONTAINER_MEMORY_5MIN_AVG_SQL = "WITH" + CONTAINER_EVENTS_CTE + """
SELECT container_id, time_bucket(INTERVAL 300 SECOND, event_time) AS window_start, count(*)::BIGINT AS points,
       avg(value) AS avg_pct, max(value) AS max_pct
FROM points WHERE container_id IS NOT NULL GROUP BY ALL
"""

CONTAINER_REJECT_REPORT_SQL = "WITH" + CONTAINER_EVENTS_CTE + """
SELECT CAST(ts AS DATE) AS day, reason, count(*)::BIGINT AS rows FROM (
  SELECT ts, coalesce(reject_reason,
           CASE WHEN NOT (memory_utilized IS NOT NULL AND memory_reserved IS NOT NULL
                          AND memory_utilized <> 0 AND memory_reserved <> 0) THEN 'no_metric' END) AS reason
  FROM decoded)
WHERE reason IS NOT NULL GROUP BY ALL
"""

SUSTAINED_MEMORY_PRESSURE_SQL = "WITH" + CONTAINER_EVENTS_CTE + """,
p AS (SELECT container_id, event_id, event_time, value, value > 80 AS hot,
             lag(value > 80) OVER (PARTITION BY container_id ORDER BY event_time, event_id) AS prev_hot
      FROM points WHERE container_id IS NOT NULL),
e AS (SELECT *, sum(CASE WHEN hot AND NOT coalesce(prev_hot, false) THEN 1 ELSE 0 END)
               OVER (PARTITION BY container_id ORDER BY event_time, event_id) AS episode FROM p)
SELECT container_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*)::BIGINT AS points,
       max(value) AS max_pct
FROM e WHERE hot GROUP BY container_id, episode HAVING count(*) >= 3
"""

CONTAINER_MEMORY_TREND_SQL = "WITH" + CONTAINER_EVENTS_CTE + """
SELECT container_id, CAST(event_time AS DATE) AS day, count(*)::BIGINT AS points, avg(value) AS mean_pct,
       CASE WHEN min(event_time) < max(event_time)
            THEN regr_slope(value, epoch_us(event_time - date_trunc('day', event_time)) / 3600000000.0) END AS slope_pct_per_hour
FROM points WHERE container_id IS NOT NULL GROUP BY ALL
"""

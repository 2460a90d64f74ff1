"""Scraped memory time series: label parsing, instant averages, ratios and gaps.

A series is written as a label dump ``key - value, key - value, ...``; its
identity is the set of pairs, so the pairs are sorted before they are used as a
key.  At every instant ``t``, a multiple of the step, each series contributes its
latest sample in ``(t - lookback, t]``.  Step and lookback are 300 seconds unless a
job says otherwise.  The latest sample of a step is a grouped ``max`` over
``(ts, value)`` with map-side combine; with a longer lookback only that one sample
is carried on to the later instants it covers.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators import sequence
from tidewater.session import read_table

STEP_SECONDS = 300
NAMESPACE = "ECS/ContainerInsights"
UTILIZED = "MemoryUtilized"
RESERVED = "MemoryReserved"


def pairs(series: Column) -> Column:
    """The pair texts of a label dump."""
    return F.split(series, ", ", -1)


def is_valid(p: Column) -> Column:
    """Whether every pair text has a ' - ' and no key is repeated."""
    keys = F.transform(p, lambda x: F.substring_index(x, " - ", 1))
    return F.forall(p, lambda x: F.locate(" - ", x) > 0) & (F.size(F.array_distinct(keys)) == F.size(keys))


def parse_labels(df: DataFrame, col: str = "series") -> DataFrame:
    """Add ``metric, labels, label_count, valid`` parsed from a label dump column.

    Pairs split on their first ' - '.  A dump with a repeated key or a pair
    without ' - ' is invalid: labels and metric are null.
    """
    p = pairs(F.col(col))
    valid = is_valid(p)
    entries = F.transform(
        p,
        lambda x: F.struct(
            F.substring_index(x, " - ", 1).alias("key"),
            F.substring(x, F.locate(" - ", x) + 3, F.lit(1 << 30)).alias("value"),
        ),
    )
    labels = F.when(valid, F.map_from_entries(entries))
    return df.withColumns(
        {
            "labels": labels,
            "metric": labels["__name__"],
            "label_count": F.size(p).cast("int"),
            "valid": valid,
        }
    )


def series_id(series: Column) -> Column:
    """A key equal for dumps holding the same pairs in any order."""
    return F.array_join(F.sort_array(F.array_distinct(pairs(series))), ", ")


def label(series: Column, key: str) -> Column:
    """The value of label ``key`` in a dump (its first pair with that key), null if absent.

    A regular expression anchored at a pair boundary, so it runs as generated
    code on every sample; a value never holds ', ', which separates pairs.
    """
    pattern = r"(?:^|, )\Q" + key + r"\E - (.*?)(?=, |$)"
    return F.when(series.rlike(pattern), F.regexp_extract(series, pattern, 1))


def instant(ts: Column, step_seconds: int = STEP_SECONDS) -> Column:
    """The evaluation instant of a sample: the smallest multiple of the step at or after ts."""
    step = step_seconds * 1_000_000
    up = F.ceil(text.epoch_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step)
    return text.from_epoch_micros(up)


def latest_per_instant(
    samples: DataFrame, group_cols: list[str], step_seconds: int = STEP_SECONDS, lookback_seconds: int | None = None
) -> DataFrame:
    """Per series and instant: the value of its latest sample in the lookback (ties: the largest value).

    Without ``lookback_seconds`` the lookback is one step.
    """
    lookback = (lookback_seconds or step_seconds) * 1_000_000
    s = samples.withColumn("eval_ts", instant(F.col("ts"), step_seconds))
    agg = s.groupBy("_sid", "eval_ts", *group_cols).agg(F.max(F.struct("ts", "value")).alias("_l"))
    if lookback != step_seconds * 1_000_000:
        steps = F.explode(F.sequence(F.lit(0), F.lit((lookback - 1) // (step_seconds * 1_000_000)))).alias("_k")
        at = text.epoch_micros(F.col("eval_ts")) + F.col("_k").cast("bigint") * F.lit(step_seconds * 1_000_000)
        covered = agg.select("_sid", "eval_ts", *group_cols, "_l", steps).withColumn("_at", at)
        covered = covered.where(F.col("_at") - F.lit(lookback) < text.epoch_micros(F.col("_l.ts")))
        agg = covered.withColumn("eval_ts", text.from_epoch_micros(F.col("_at"))).groupBy("_sid", "eval_ts", *group_cols).agg(F.max("_l").alias("_l"))
    return agg.select("_sid", "eval_ts", *group_cols, F.col("_l.value").alias("value"))


def selected(samples: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Samples of series whose Namespace is exactly ``namespace``, with series keys."""
    s = samples.withColumns(
        {
            "_sid": series_id(F.col("series")),
            "_metric": label(F.col("series"), "MetricName"),
            "_ns": label(F.col("series"), "Namespace"),
        }
    )
    return s.where(F.col("_ns") == F.lit(namespace))


def labelled(samples: DataFrame, name: str, labels: Mapping[str, str]) -> DataFrame:
    """Samples of the series called ``name`` that carry every given label with exactly that value.

    Dumps that :func:`parse_labels` calls invalid are never selected.
    """
    p = pairs(F.col("series"))
    keep = F.lit(True)
    for key, value in {**labels, "__name__": name}.items():
        # a key ends at the first ' - ' of its pair, so it cannot hold one
        keep = keep & (F.array_contains(p, f"{key} - {value}") if " - " not in key else F.lit(False))
    return samples.where(keep & is_valid(p))


def instant_average(
    samples: DataFrame, by: list[str], step_seconds: int = STEP_SECONDS, lookback_seconds: int | None = None
) -> DataFrame:
    """Per instant and ``by`` columns: contributing series and the mean latest value."""
    latest = latest_per_instant(samples, by, step_seconds, lookback_seconds)
    return latest.groupBy(*by, "eval_ts").agg(
        F.count(F.lit(1)).alias("series_count"), F.avg("value").alias("avg_value")
    )


def utilization_ratio(
    samples: DataFrame, by: list[str], step_seconds: int = STEP_SECONDS, lookback_seconds: int | None = None
) -> DataFrame:
    """avg utilized / avg reserved * 100 per instant and ``by`` columns (NaN kept)."""
    avg = instant_average(samples, ["_metric", *by], step_seconds, lookback_seconds)
    u = avg.where(F.col("_metric") == UTILIZED).select(*by, "eval_ts", F.col("avg_value").alias("avg_utilized"))
    r = avg.where(F.col("_metric") == RESERVED).select(*by, "eval_ts", F.col("avg_value").alias("avg_reserved"))
    both = u.join(r, [*by, "eval_ts"])
    both = both.where(F.col("avg_reserved") != 0)
    return both.withColumn(
        "utilization_pct", F.col("avg_utilized") / F.col("avg_reserved") * F.lit(100.0)
    )


# ---------------------------------------------------------------- queries


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_points")


def series_label_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct label dump parsed into metric name, label map and validity."""
    distinct = _points(spark, root).select("series").distinct()
    return parse_labels(distinct).select("series", "metric", "labels", "label_count", "valid")


def labelled_series_samples(
    spark: SparkSession, root: str, name: str = "fleet_ECS_ContainerInsights_MemoryUtilized",
    labels: Mapping[str, str] = MappingProxyType({"Namespace": NAMESPACE}),
) -> DataFrame:
    """All samples of the series chosen by metric name and labels, to look into one service, cluster or quantile."""
    return labelled(_points(spark, root), name, labels).select("series", "ts", "value")


def series_instant_average(
    spark: SparkSession, root: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Per metric and five-minute instant: contributing series and mean latest value."""
    s = selected(_points(spark, root), namespace).where(F.col("_metric").isNotNull())
    out = instant_average(s, ["_metric"])
    return out.select(F.col("_metric").alias("metric_name"), "eval_ts", "series_count", "avg_value")


def memory_utilization_alert(
    spark: SparkSession, root: str, threshold: float | None = 80.0
) -> DataFrame:
    """Instants where average utilized over average reserved memory exceeds 80 percent."""
    s = selected(_points(spark, root))
    out = utilization_ratio(s, [])
    if threshold is not None:
        pct = F.col("utilization_pct")
        out = out.where(~F.isnan(pct) & (pct > F.lit(threshold)))
    return out.select("eval_ts", "avg_utilized", "avg_reserved", "utilization_pct")


def incidents(firing: DataFrame, step_seconds: int) -> DataFrame:
    """Join firing instants that follow each other without a gap.

    ``firing`` has one row per instant, ``eval_ts``, with its ``utilization_pct``.  Numbering the
    instants in order makes those of one run differ from their number by the same amount.
    """
    days = firing.withColumn("_day", sequence.time_bucket(F.col("eval_ts"), 86400))
    numbered = sequence.keyed_row_number(days, [], ["eval_ts"], "_day", "_n")
    run = (text.epoch_micros(F.col("eval_ts")) / F.lit(step_seconds * 1_000_000)).cast("bigint") - F.col("_n")
    return numbered.groupBy(run.alias("_run")).agg(
        F.min("eval_ts").alias("started_at"), F.max("eval_ts").alias("ended_at"),
        F.count("*").alias("instants"), F.max("utilization_pct").alias("peak_pct"),
    ).drop("_run")


def memory_alert_incidents(
    spark: SparkSession, root: str, threshold: float = 80.0, step_seconds: int = 60, lookback_seconds: int = 300
) -> DataFrame:
    """The memory alert checked every minute, one row per uninterrupted run of firing minutes."""
    ratio = utilization_ratio(selected(_points(spark, root)), [], step_seconds, lookback_seconds)
    pct = F.col("utilization_pct")
    return incidents(ratio.where(~F.isnan(pct) & (pct > F.lit(threshold))), step_seconds)


def cluster_utilization_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster and five-minute instant: utilized-to-reserved memory ratio."""
    s = selected(_points(spark, root)).withColumn("cluster", label(F.col("series"), "ClusterName"))
    s = s.where(F.col("cluster").isNotNull())
    out = utilization_ratio(s, ["cluster"])
    return out.select("cluster", "eval_ts", "avg_utilized", "avg_reserved", "utilization_pct")


def series_dimension(samples: DataFrame) -> DataFrame:
    """One row per distinct series text: its sorted ``key=value`` key, metric and cluster.

    The label set is parsed once per series rather than once per sample.
    """
    distinct = samples.select("series").distinct()
    sorted_pairs = F.array_sort(
        F.transform(
            F.array_distinct(pairs(F.col("series"))),
            lambda x: F.struct(
                F.substring_index(x, " - ", 1).alias("k"),
                F.substring(x, F.locate(" - ", x) + 3, F.lit(1 << 30)).alias("v"),
            ),
        )
    )
    key = F.array_join(F.transform(sorted_pairs, lambda e: F.concat(e["k"], F.lit("="), e["v"])), ",")
    return distinct.select(
        "series",
        key.alias("series_key"),
        label(F.col("series"), "__name__").alias("metric"),
        label(F.col("series"), "ClusterName").alias("cluster"),
    )


def series_sample_gaps(
    spark: SparkSession, root: str, max_gap_seconds: int = 900, bucket_seconds: int = 86400
) -> DataFrame:
    """Consecutive samples of one series further apart than ``max_gap_seconds``."""
    pts = _points(spark, root)
    # one row per series and instant of sampling, then the series' labels
    at = pts.select("series", "ts").distinct()
    s = at.join(series_dimension(pts), "series").groupBy("series_key", "ts").agg(
        F.first("metric").alias("metric"), F.first("cluster").alias("cluster")
    )
    s = s.withColumn("_b", sequence.time_bucket(F.col("ts"), bucket_seconds))
    s = sequence.keyed_lag(s, ["series_key"], ["ts"], "_b", {"ts": "gap_start"})
    gap = text.seconds_between(F.col("gap_start"), F.col("ts"))
    out = s.where(F.col("gap_start").isNotNull() & (gap > F.lit(float(max_gap_seconds))))
    return out.select(
        "series_key", "metric", "cluster", "gap_start", F.col("ts").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _label_sql(key: str) -> str:
    pick = f"list_filter(string_split(series, ', '), lambda x: strpos(x, ' - ') > 0 AND split_part(x, ' - ', 1) = '{key}')[1]"
    return f"substr({pick}, strpos({pick}, ' - ') + 3)"


#: Latest sample per series and five-minute instant, with metric, namespace and cluster.
_LATEST_CTE = f"""
s AS (
  SELECT ts, value, array_to_string(list_sort(list_distinct(string_split(series, ', '))), ', ') AS sid,
         {_label_sql('MetricName')} AS metric, {_label_sql('Namespace')} AS ns,
         {_label_sql('ClusterName')} AS cluster,
         make_timestamp((epoch_us(ts) + 299999999) // 300000000 * 300000000) AS eval_ts
  FROM metric_points),
latest AS (
  SELECT sid, eval_ts, any_value(metric) AS metric, any_value(cluster) AS cluster,
         (list(value ORDER BY ts, value))[-1] AS value
  FROM s WHERE ns = 'ECS/ContainerInsights' GROUP BY sid, eval_ts)
"""

SERIES_INSTANT_AVERAGE_SQL = "WITH" + _LATEST_CTE + """
SELECT metric AS metric_name, eval_ts, count(*)::BIGINT AS series_count, avg(value) AS avg_value
FROM latest WHERE metric IS NOT NULL GROUP BY metric, eval_ts
"""

MEMORY_UTILIZATION_ALERT_SQL = "WITH" + _LATEST_CTE + """,
u AS (SELECT eval_ts, avg(value) AS a FROM latest WHERE metric = 'MemoryUtilized' GROUP BY eval_ts),
r AS (SELECT eval_ts, avg(value) AS a FROM latest WHERE metric = 'MemoryReserved' GROUP BY eval_ts)
SELECT u.eval_ts, u.a AS avg_utilized, r.a AS avg_reserved, u.a / r.a * 100 AS utilization_pct
FROM u JOIN r USING (eval_ts)
WHERE r.a <> 0 AND NOT isnan(u.a / r.a * 100) AND u.a / r.a * 100 > 80
"""

MEMORY_ALERT_INCIDENTS_SQL = f"""
WITH s AS (
  SELECT ts, value, array_to_string(list_sort(list_distinct(string_split(series, ', '))), ', ') AS sid,
         {_label_sql('MetricName')} AS metric, {_label_sql('Namespace')} AS ns
  FROM metric_points),
covered AS (
  SELECT *, (epoch_us(ts) + 59999999) // 60000000 + k AS minute FROM s, range(5) r(k)
  WHERE ns = 'ECS/ContainerInsights' AND ((epoch_us(ts) + 59999999) // 60000000 + k) * 60000000 - 300000000 < epoch_us(ts)),
latest AS (SELECT sid, any_value(metric) AS metric, minute, (list(value ORDER BY ts, value))[-1] AS value FROM covered GROUP BY sid, minute),
u AS (SELECT minute, avg(value) AS a FROM latest WHERE metric = 'MemoryUtilized' GROUP BY minute),
r AS (SELECT minute, avg(value) AS a FROM latest WHERE metric = 'MemoryReserved' GROUP BY minute),
firing AS (
  SELECT minute, u.a / r.a * 100 AS pct, minute - row_number() OVER (ORDER BY minute) AS run FROM u JOIN r USING (minute)
  WHERE r.a <> 0 AND NOT isnan(u.a / r.a * 100) AND u.a / r.a * 100 > 80)
SELECT make_timestamp(min(minute) * 60000000) AS started_at, make_timestamp(max(minute) * 60000000) AS ended_at,
       count(*)::BIGINT AS instants, max(pct) AS peak_pct
FROM firing GROUP BY run
"""

CLUSTER_UTILIZATION_RATIO_SQL = "WITH" + _LATEST_CTE + """,
u AS (SELECT cluster, eval_ts, avg(value) AS a FROM latest WHERE metric = 'MemoryUtilized' AND cluster IS NOT NULL GROUP BY ALL),
r AS (SELECT cluster, eval_ts, avg(value) AS a FROM latest WHERE metric = 'MemoryReserved' AND cluster IS NOT NULL GROUP BY ALL)
SELECT cluster, eval_ts, u.a AS avg_utilized, r.a AS avg_reserved, u.a / r.a * 100 AS utilization_pct
FROM u JOIN r USING (cluster, eval_ts)
WHERE r.a <> 0 OR isnan(r.a)
"""

SERIES_LABEL_PARSE_SQL = """
WITH p AS (SELECT DISTINCT series, string_split(series, ', ') AS prs FROM metric_points),
v AS (SELECT series, prs,
        list_bool_and(list_transform(prs, lambda x: strpos(x, ' - ') > 0))
        AND len(list_distinct(list_transform(prs, lambda x: split_part(x, ' - ', 1)))) = len(prs) AS valid
      FROM p)
SELECT series,
  CASE WHEN valid THEN substr(list_filter(prs, lambda x: split_part(x, ' - ', 1) = '__name__')[1],
                              strpos(list_filter(prs, lambda x: split_part(x, ' - ', 1) = '__name__')[1], ' - ') + 3) END AS metric,
  CASE WHEN valid THEN map_from_entries(list_transform(prs, lambda x: {'key': split_part(x, ' - ', 1),
                                                                   'value': substr(x, strpos(x, ' - ') + 3)})) END AS labels,
  len(prs)::INTEGER AS label_count, valid
FROM v
"""

SERIES_SAMPLE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT series, ts FROM metric_points),
k AS (
  SELECT ts,
    array_to_string(list_transform(list_sort(list_transform(list_distinct(string_split(series, ', ')),
        lambda x: {{'k': split_part(x, ' - ', 1), 'v': substr(x, strpos(x, ' - ') + 3)}})), lambda e: e.k || '=' || e.v), ',') AS series_key,
    {_label_sql('__name__')} AS metric, {_label_sql('ClusterName')} AS cluster
  FROM d),
u AS (SELECT series_key, ts, any_value(metric) AS metric, any_value(cluster) AS cluster FROM k GROUP BY series_key, ts),
g AS (SELECT *, lag(ts) OVER (PARTITION BY series_key ORDER BY ts) AS gap_start FROM u)
SELECT series_key, metric, cluster, gap_start, ts AS gap_end, epoch_us(ts - gap_start) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch_us(ts - gap_start) > 900000000
"""

#: Samples of the default metric in the default namespace; a repeated key makes a dump invalid.
LABELLED_SERIES_SAMPLES_SQL = """
WITH p AS (SELECT *, string_split(series, ', ') AS pairs FROM metric_points)
SELECT series, ts, value FROM p
WHERE list_contains(pairs, '__name__ - fleet_ECS_ContainerInsights_MemoryUtilized')
  AND list_contains(pairs, 'Namespace - ECS/ContainerInsights')
  AND len(list_filter(pairs, lambda x: NOT contains(x, ' - '))) = 0
  AND len(list_distinct(list_transform(pairs, lambda x: split_part(x, ' - ', 1)))) = len(pairs)
"""

"""Run history of the export jobs: task and batch outcomes, status and run reports.

A task is one (batch_id, server, database_name, table_name) launch; it may run
up to three attempts (two retries).  All reports are grouped aggregations;
"latest" choices are ``max`` over a struct led by the ordering columns, which
Spark combines map-side like any other aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.session import read_table

TASK = ["batch_id", "server", "database_name", "table_name"]
MAX_ATTEMPTS = 3
FAILED_STATES = ("FAILED", "STOPPED", "TIMEOUT", "ERROR")


def _in_retries(max_attempts: int = MAX_ATTEMPTS):
    return F.col("attempt").between(1, max_attempts)


def task_outcomes(runs: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per task: its attempts within the retries, success and first success."""
    ok = _in_retries(max_attempts) & (F.col("state") == "SUCCEEDED")
    return runs.groupBy(*TASK).agg(
        F.count_if(_in_retries(max_attempts)).alias("attempts"),
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("succeeded"),
        F.min(F.when(ok, F.col("attempt"))).alias("first_success"),
        F.max("started_on").alias("last_started"),
        F.max(F.struct("attempt", "started_on", "run_id", "state")).alias("_last"),
    )


def batch_outcomes(runs: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per batch: tasks, tasks that succeeded, and whether all did."""
    tasks = task_outcomes(runs, max_attempts)
    return tasks.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if("succeeded").alias("tasks_succeeded"),
        F.bool_and("succeeded").alias("succeeded"),
    )


def classify_state(state) -> "F.Column":
    """success / failure / in_progress for a run state (exact comparison)."""
    return (
        F.when(state == "SUCCEEDED", F.lit("success"))
        .when(state.isin("FAILED", "STOPPED"), F.lit("failure"))
        .otherwise(F.lit("in_progress"))
    )


def newest_runs(runs: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Each job's newest run (latest started_on, ties to the greater run_id), classified.

    With ``jobs`` (a one-column frame of job names) every listed job gets a row;
    jobs without runs are 'not_found'.
    """
    newest = runs.groupBy("job_name").agg(
        F.max(F.struct("started_on", "run_id", "state")).alias("_n")
    )
    if jobs is not None:
        newest = jobs.select("job_name").distinct().join(newest, "job_name", "left")
    return newest.select(
        "job_name",
        F.col("_n.run_id").alias("run_id"),
        F.col("_n.started_on").alias("started_on"),
        F.col("_n.state").alias("state"),
        F.when(F.col("_n").isNull(), F.lit("not_found"))
        .otherwise(classify_state(F.col("_n.state")))
        .alias("outcome"),
    )


# ---------------------------------------------------------------- queries


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def export_batch_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Per launch batch: tasks, tasks succeeded within the retries, batch success."""
    return batch_outcomes(_runs(spark, root))


def latest_job_status(
    spark: SparkSession, root: str, jobs: Sequence[str] | None = None
) -> DataFrame:
    """Each job's newest run classified as success, failure, in progress or not found."""
    runs = _runs(spark, root)
    listed = None
    if jobs is not None:
        listed = spark.createDataFrame([(j,) for j in jobs], "job_name string")
    else:
        listed = runs.select("job_name").distinct()
    return newest_runs(runs, listed)


def job_daily_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per job and day: runs, successes, failures, unfinished runs and the failure rate."""
    st = F.col("state")
    out = _runs(spark, root).groupBy("job_name", F.to_date("started_on").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(st == "SUCCEEDED").alias("succeeded"),
        F.count_if(st.isin(*FAILED_STATES)).alias("failed"),
        F.count_if(~st.isin("SUCCEEDED", *FAILED_STATES)).alias("unfinished"),
    )
    done = F.col("succeeded") + F.col("failed")
    return out.withColumn(
        "failure_rate", F.when(done > 0, F.col("failed") / done)
    )


def job_run_duration_percentiles(
    spark: SparkSession, root: str, accuracy: int = 10000
) -> DataFrame:
    """Per job: finished runs, longest run and approximate p50/p95 duration (seconds)."""
    runs = _runs(spark, root).where(F.col("completed_on").isNotNull())
    dur = text.seconds_between(F.col("started_on"), F.col("completed_on"))
    out = runs.select("job_name", dur.alias("d")).groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("d").alias("max_seconds"),
        F.percentile_approx("d", [0.5, 0.95], accuracy).alias("_q"),
    )
    return out.select(
        "job_name", "runs", "max_seconds",
        F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"),
    )


def retry_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per attempt number: runs, successes, success rate and tasks first done there."""
    runs = _runs(spark, root)
    per_attempt = runs.groupBy("attempt").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
    )
    finished = (
        task_outcomes(runs)
        .where(F.col("first_success").isNotNull())
        .groupBy(F.col("first_success").alias("attempt"))
        .agg(F.count(F.lit(1)).alias("tasks_finished_here"))
    )
    out = per_attempt.join(finished, "attempt", "left")
    return out.select(
        "attempt", "runs", "succeeded",
        (F.col("succeeded") / F.col("runs")).alias("success_rate"),
        F.coalesce("tasks_finished_here", F.lit(0)).cast("bigint").alias("tasks_finished_here"),
    )


def error_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Failed-run error messages with digit runs masked, counted per signature."""
    runs = _runs(spark, root).where(F.col("error_message").isNotNull())
    sig = F.trim(F.regexp_replace("error_message", "[0-9]+", "#"))
    return runs.groupBy(sig.alias("signature")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("job_name").alias("jobs"),
        F.min("started_on").alias("first_seen"),
        F.max("started_on").alias("last_seen"),
    )


def stuck_runs(
    spark: SparkSession, root: str, as_of: str | None = None, timeout_minutes: int = 10
) -> DataFrame:
    """Runs still starting or running longer than the timeout at ``as_of``.

    ``as_of`` defaults to the latest start in the history (a scalar subquery).
    """
    runs = _runs(spark, root)
    if as_of is None:
        now = runs.select(F.max("started_on")).scalar()
    else:
        now = F.lit(as_of).cast("timestamp_ntz")
    age_us = text.epoch_micros(now) - text.epoch_micros(F.col("started_on"))
    out = runs.where(
        F.col("state").isin("RUNNING", "STARTING")
        & (F.col("started_on") <= now)
        & (age_us > F.lit(timeout_minutes * 60_000_000))
    )
    return out.select(
        "run_id", "job_name", "state", "started_on",
        F.floor(age_us / F.lit(60_000_000)).cast("bigint").alias("minutes_running"),
    )


def server_export_health(spark: SparkSession, root: str) -> DataFrame:
    """Per source server: tasks, successes within retries, attempts and failed batches."""
    tasks = task_outcomes(_runs(spark, root))
    return tasks.groupBy("server").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if("succeeded").alias("tasks_succeeded"),
        (F.count_if("succeeded") / F.count(F.lit(1))).alias("success_rate"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count_distinct(F.when(~F.col("succeeded"), F.col("batch_id"))).alias("failed_batches"),
    )


def latest_task_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the most recent export task of every server, database and table."""
    tasks = task_outcomes(_runs(spark, root))
    latest = tasks.groupBy("server", "database_name", "table_name").agg(
        F.max(
            F.struct("last_started", "batch_id", "attempts", "succeeded", F.col("_last.state").alias("last_state"))
        ).alias("t")
    )
    return latest.select(
        "server", "database_name", "table_name",
        F.col("t.batch_id").alias("batch_id"),
        F.col("t.last_started").alias("last_started"),
        F.col("t.attempts").alias("attempts"),
        F.col("t.succeeded").alias("succeeded"),
        F.col("t.last_state").alias("last_state"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TASKS_SQL = """
tasks AS (
  SELECT batch_id, server, database_name, table_name,
         count(*) FILTER (WHERE attempt BETWEEN 1 AND 3) AS attempts,
         coalesce(bool_or(attempt BETWEEN 1 AND 3 AND state = 'SUCCEEDED'), false) AS succeeded,
         min(attempt) FILTER (WHERE attempt BETWEEN 1 AND 3 AND state = 'SUCCEEDED') AS first_success,
         max(started_on) AS last_started,
         arg_max(state, (attempt, started_on, run_id)) AS last_state
  FROM job_runs GROUP BY ALL)
"""

EXPORT_BATCH_OUTCOME_SQL = "WITH" + _TASKS_SQL + """
SELECT batch_id, count(*)::BIGINT AS tasks, count(*) FILTER (WHERE succeeded)::BIGINT AS tasks_succeeded,
       bool_and(succeeded) AS succeeded
FROM tasks GROUP BY batch_id
"""

LATEST_JOB_STATUS_SQL = """
SELECT job_name, arg_max(run_id, (started_on, run_id)) AS run_id, max(started_on) AS started_on,
       arg_max(state, (started_on, run_id)) AS state,
       CASE WHEN arg_max(state, (started_on, run_id)) = 'SUCCEEDED' THEN 'success'
            WHEN arg_max(state, (started_on, run_id)) IN ('FAILED', 'STOPPED') THEN 'failure'
            ELSE 'in_progress' END AS outcome
FROM job_runs GROUP BY job_name
"""

JOB_DAILY_FAILURE_RATE_SQL = """
SELECT job_name, CAST(started_on AS DATE) AS day, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED')::BIGINT AS succeeded,
       count(*) FILTER (WHERE state IN ('FAILED','STOPPED','TIMEOUT','ERROR'))::BIGINT AS failed,
       count(*) FILTER (WHERE state NOT IN ('SUCCEEDED','FAILED','STOPPED','TIMEOUT','ERROR'))::BIGINT AS unfinished,
       CASE WHEN count(*) FILTER (WHERE state IN ('SUCCEEDED','FAILED','STOPPED','TIMEOUT','ERROR')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE state IN ('FAILED','STOPPED','TIMEOUT','ERROR'))::DOUBLE
                 / count(*) FILTER (WHERE state IN ('SUCCEEDED','FAILED','STOPPED','TIMEOUT','ERROR')) END AS failure_rate
FROM job_runs GROUP BY ALL
"""

RETRY_EFFECTIVENESS_SQL = "WITH" + _TASKS_SQL + """,
per AS (SELECT attempt, count(*)::BIGINT AS runs, count(*) FILTER (WHERE state = 'SUCCEEDED')::BIGINT AS succeeded
        FROM job_runs GROUP BY attempt),
fin AS (SELECT first_success AS attempt, count(*)::BIGINT AS n FROM tasks WHERE first_success IS NOT NULL GROUP BY 1)
SELECT per.attempt, runs, succeeded, succeeded::DOUBLE / runs AS success_rate,
       coalesce(fin.n, 0)::BIGINT AS tasks_finished_here
FROM per LEFT JOIN fin USING (attempt)
"""

ERROR_SIGNATURES_SQL = """
SELECT trim(regexp_replace(error_message, '[0-9]+', '#', 'g')) AS signature, count(*)::BIGINT AS runs,
       count(DISTINCT job_name)::BIGINT AS jobs, min(started_on) AS first_seen, max(started_on) AS last_seen
FROM job_runs WHERE error_message IS NOT NULL GROUP BY 1
"""

STUCK_RUNS_SQL = """
WITH now AS (SELECT max(started_on) AS t FROM job_runs)
SELECT run_id, job_name, state, started_on,
       floor(epoch_us(now.t - started_on) / 60000000)::BIGINT AS minutes_running
FROM job_runs, now
WHERE state IN ('RUNNING', 'STARTING') AND started_on <= now.t
  AND epoch_us(now.t - started_on) > 600000000
"""

SERVER_EXPORT_HEALTH_SQL = "WITH" + _TASKS_SQL + """
SELECT server, count(*)::BIGINT AS tasks, count(*) FILTER (WHERE succeeded)::BIGINT AS tasks_succeeded,
       count(*) FILTER (WHERE succeeded)::DOUBLE / count(*) AS success_rate,
       sum(attempts)::BIGINT AS attempts,
       count(DISTINCT batch_id) FILTER (WHERE NOT succeeded)::BIGINT AS failed_batches
FROM tasks GROUP BY server
"""

LATEST_TASK_OUTCOME_SQL = "WITH" + _TASKS_SQL + """
SELECT server, database_name, table_name,
       arg_max(batch_id, (last_started, batch_id)) AS batch_id,
       max(last_started) AS last_started,
       arg_max(attempts, (last_started, batch_id))::BIGINT AS attempts,
       arg_max(succeeded, (last_started, batch_id)) AS succeeded,
       arg_max(last_state, (last_started, batch_id)) AS last_state
FROM tasks GROUP BY ALL
"""


def run_overlaps(runs: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Runs that start while another run of the same job is still open.

    A sweep over start (+1) and end (-1) events per job: the running sum at a
    start is the number of runs open then, itself included.  No pairs of runs
    are formed, and the running sum is bucketed by day, so a busy job spreads
    over many tasks.  Unfinished runs stay open.  At equal times an end is
    counted before a start, so back-to-back runs do not overlap.
    """
    from tidewater.operators import sequence

    starts = runs.select(
        "job_name", "run_id", F.col("started_on").alias("t"), F.lit(1).alias("d"), F.lit(1).alias("_o")
    )
    ends = runs.where(F.col("completed_on").isNotNull()).select(
        "job_name", "run_id", F.col("completed_on").alias("t"), F.lit(-1).alias("d"), F.lit(0).alias("_o")
    )
    ev = starts.unionByName(ends).withColumn("_b", sequence.time_bucket(F.col("t"), bucket_seconds))
    ev = sequence.keyed_running_sum(ev, ["job_name"], ["t", "_o", "run_id"], "_b", "d", "open_runs")
    hit = ev.where((F.col("d") == 1) & (F.col("open_runs") > 1))
    return hit.select("run_id", "job_name", F.col("t").alias("started_on"), "open_runs")


def job_run_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Export runs started while another run of the same job was still running."""
    return run_overlaps(_runs(spark, root))


JOB_RUN_OVERLAP_SQL = """
WITH ev AS (
  SELECT job_name, run_id, started_on AS t, 1 AS d, 1 AS o FROM job_runs
  UNION ALL
  SELECT job_name, run_id, completed_on, -1, 0 FROM job_runs WHERE completed_on IS NOT NULL),
s AS (SELECT *, sum(d) OVER (PARTITION BY job_name ORDER BY t, o, run_id ROWS UNBOUNDED PRECEDING) AS open_runs FROM ev)
SELECT run_id, job_name, t AS started_on, open_runs::BIGINT AS open_runs FROM s WHERE d = 1 AND open_runs > 1
"""


def batch_makespans(runs: DataFrame) -> DataFrame:
    """Per server and launch batch: first start, last end and the span between them.

    The end is null while any run of the batch on that server is unfinished.
    One aggregation with map-side combine, grouped by (server, batch).
    """
    unfinished = F.count_if(F.col("completed_on").isNull())
    out = runs.groupBy("server", "batch_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("database_name", "table_name").alias("tasks"),
        F.min("started_on").alias("first_start"),
        F.when(unfinished == 0, F.max("completed_on")).alias("last_end"),
    )
    return out.withColumn(
        "makespan_seconds", text.seconds_between(F.col("first_start"), F.col("last_end"))
    )


def server_batch_makespan(spark: SparkSession, root: str) -> DataFrame:
    """How long each launch batch kept each source server busy, to find slow servers."""
    return batch_makespans(_runs(spark, root))


SERVER_BATCH_MAKESPAN_SQL = """
SELECT server, batch_id, count(*)::BIGINT AS runs, count(DISTINCT (database_name, table_name))::BIGINT AS tasks,
       min(started_on) AS first_start,
       CASE WHEN count(*) FILTER (WHERE completed_on IS NULL) = 0 THEN max(completed_on) END AS last_end,
       CASE WHEN count(*) FILTER (WHERE completed_on IS NULL) = 0
            THEN epoch_us(max(completed_on) - min(started_on)) / 1e6 END AS makespan_seconds
FROM job_runs GROUP BY server, batch_id
"""

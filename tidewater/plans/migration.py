"""The whole migration run in order, with one outcome row per stage."""

from __future__ import annotations

import time
import traceback

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import bus, job_logs, job_runs, notices
from tidewater.plans import alerts, loads
from tidewater.session import read_table, run_dir
from tidewater.sources import sinks


def end_to_end_migration_run(spark: SparkSession, root: str, jdbc_url: str | None = None) -> DataFrame:
    """Shard export, rule-selected import, resumable CSV load, typed database export
    and the job-health alerts, in order; one row per stage with its outcome.

    A failed stage is recorded with its error and the run goes on with the next
    stage, as each stage reads only the source tables.
    """
    work = run_dir(spark, "end_to_end_migration_run")
    results = []

    def stage(name: str, fn) -> None:
        t0 = time.time()
        try:
            rows = fn()
            results.append((name, "succeeded", int(rows), round(time.time() - t0, 3), None))
        except Exception as exc:  # the outcome table records the failure
            results.append((name, "failed", None, round(time.time() - t0, 3), traceback.format_exc()))

    frames_src = read_table(spark, root, "can_frames")

    def export():
        outcomes = loads.export_shards(frames_src, f"{work}/shards")
        bad = [o for o in outcomes if not o.succeeded]
        if bad:
            raise RuntimeError(f"{len(bad)} shards failed")
        return len(outcomes)

    def rule_import():
        rules = [r.asDict() for r in read_table(spark, root, "load_rules").collect()]
        loads.import_by_rules(frames_src, rules, f"{work}/import")
        return spark.read.parquet(f"{work}/import").count() if sinks.path_exists(spark, f"{work}/import") else 0

    def csv_load():
        ledger = f"{work}/ledger"
        read_table(spark, root, "load_ledger").write.parquet(ledger)
        done = loads.resumable_load(read_table(spark, root, "bus_csv"), ledger, f"{work}/lake")
        return len(done)

    def db_export():
        url = jdbc_url or f"jdbc:derby:memory:{work.rsplit('/', 1)[-1]};create=true"
        sinks.jdbc_create_table(spark, url, "TBL_BUS", loads.bus_table_ddl("TBL_BUS"))
        loads.export_typed_csv(read_table(spark, root, "bus_csv"), url, "TBL_BUS", f"{work}/db_quarantine")
        return sinks.jdbc_read(spark, url, "TBL_BUS").count()

    def health_alerts():
        box = f"{work}/outbox"
        sinks.append_new(alerts.outbox_entries(spark, root), box, alerts.OUTBOX_KEY)
        return spark.read.parquet(box).count()

    def export_outcome():
        batches = job_runs.batch_outcomes(read_table(spark, root, "job_runs"))
        batches.write.parquet(f"{work}/batch_outcomes")
        return spark.read.parquet(f"{work}/batch_outcomes").count()

    for name, fn in [
        ("shard_export", export),
        ("rule_selected_import", rule_import),
        ("resumable_csv_load", csv_load),
        ("typed_database_export", db_export),
        ("export_batch_outcome", export_outcome),
        ("job_health_alerts", health_alerts),
    ]:
        stage(name, fn)
    out = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(results)],
        "stage_no int, stage string, outcome string, rows bigint, seconds double, error string",
    )
    return out

"""Landed telemetry CSV of table ``dbo.tbl_Bus``: typing, validation and analytics.

The landing is a table of text lines (``file_path, line_no, line``).  Typing is a
single projection of built-in expressions, so it stays inside whole-stage codegen
and scales with the scan.  Per-key results use aggregations with partial
(map-side) combine; ordered per-vehicle scans go through
:mod:`tidewater.operators.sequence`, which spreads one vehicle over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators import sequence
from tidewater.sources.table_def import ColumnDef, TableDef, type_fields, typed_projection
from tidewater.sources.table_def import constraint_violations as table_constraints
from tidewater.session import cut_lineage, read_table, run_dir

#: Declaration of table tbl_Bus: columns in file order with declared type,
#: nullability, key flag, date format and fractional scale.
BUS_TABLE = TableDef(
    name="tbl_Bus",
    path="dbo/tbl_bus/",
    owner="dbo",
    columns=(
        ColumnDef("tracking_id", "INT8", nullable=False, key=True),
        ColumnDef("gps_update", "DATETIME", nullable=False, key=True, date_format="YYYY-MM-dd HH:mm:ss"),
        ColumnDef("created_utc", "DATETIME", date_format="YYYY-MM-dd HH:mm:ss.F", scale=3),
        ColumnDef("modified_utc", "DATETIME", date_format="YYYY-MM-dd HH:mm:ss.F", scale=3),
        ColumnDef("traction_battery", "REAL4"),
        ColumnDef("battery_health", "REAL4"),
        ColumnDef("range", "INT2"),
        ColumnDef("battery_charging_ind", "BOOLEAN"),
    ),
)
#: Declared columns of tbl_Bus with their Spark types.
BUS_COLUMNS = [(c.name, c.spark_type) for c in BUS_TABLE.columns]
BUS_NAMES = [n for n, _ in BUS_COLUMNS]
BUS_KEY = ["tracking_id", "gps_update"]
BOM = "\ufeff"  # byte-order mark some landed files start with


def table_path(file_path: Column) -> Column:
    """The folder of a landed file: its path without the last '/' and file name."""
    return F.regexp_replace(file_path, r"/[^/]*$", "")


def is_header(line: Column) -> Column:
    """A header line: its first field, without a leading BOM and blanks, is 'tracking_id'."""
    first = F.split(line, ",", -1)[0]
    first = F.regexp_replace(first, rf"^[\s{BOM}]+|\s+$", "")
    return F.coalesce(first == F.lit("tracking_id"), F.lit(False))


def raw_fields(lines: DataFrame, n: int = 8) -> DataFrame:
    """The first ``n`` comma-separated fields of every line, as delivered.

    Blanks, case and a byte-order mark are kept; an empty or missing field is null.
    """
    parts = F.split(F.col("line"), ",", -1)
    cols = [F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit("")).alias(f"c{i}") for i in range(n)]
    return lines.select("file_path", "line_no", *cols)


def _typed_projection(lines: DataFrame) -> DataFrame:
    """Split every non-header line and type its fields (keeping text and values)."""
    parts = F.split(F.regexp_replace(F.col("line"), rf"^{BOM}", ""), ",", -1)
    df = lines.where(~is_header(F.col("line"))).select(
        "file_path", "line_no", "line", parts.alias("_parts")
    )
    return typed_projection(df, BUS_TABLE, "_parts", ["file_path", "line_no", "line"])


def typed_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Type every data line into the declared columns, with a reject reason.

    ``reject_reason`` is 'field_count' unless the line has exactly 8 fields, else the
    name of the first declared column whose non-empty text does not parse, else
    null.  Rejected rows carry null typed columns.  Header lines give no row.
    """
    parts = F.split(F.regexp_replace(F.col("line"), rf"^{BOM}", ""), ",", -1)
    df = lines.where(~is_header(F.col("line"))).select(
        "file_path", "line_no", "line", parts.alias("_parts")
    )
    return type_fields(df, BUS_TABLE, "_parts", ["file_path", "line_no"], ["line"] if keep_line else [])


def land_typed(lines: DataFrame, out: str) -> DataFrame:
    """Type every data line once, write the rows below ``out`` and return them as written.

    Accepted rows go to ``out/rejected=false``.  Rejected ones go to ``out/rejected=true`` with
    the original ``line`` and the reason, so that they can be mended and loaded again.
    """
    rejected = F.col("reject_reason").isNotNull()
    typed = typed_lines(lines, keep_line=True).withColumns(
        {"line": F.when(rejected, F.col("line")), "rejected": rejected}
    )
    typed.write.partitionBy("rejected").parquet(out)
    return lines.sparkSession.read.schema(typed.schema).parquet(out)


def valid_rows(lines: DataFrame) -> DataFrame:
    """Typed rows without a reject reason."""
    return typed_lines(lines).where(F.col("reject_reason").isNull()).drop("reject_reason")


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Valid typed rows whose primary key columns are both present."""
    return valid_rows(lines).where(
        F.col("tracking_id").isNotNull() & F.col("gps_update").isNotNull()
    )


def latest_version(rows: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per (tracking_id, gps_update): the most recently modified version, with the columns ``also``.

    A ``max`` over a struct led by the version order is an ordinary aggregate, so
    Spark combines map-side before the shuffle and a hot vehicle never lands whole
    in one task.
    """
    payload = [*[c for c in BUS_NAMES if c not in BUS_KEY], *also]
    best = F.max(
        F.struct(
            F.col("modified_utc").alias("_m"),
            F.col("file_path").alias("_f"),
            F.col("line_no").alias("_l"),
            *[F.col(c) for c in payload],
        )
    ).alias("_best")
    out = rows.groupBy(*BUS_KEY).agg(best)
    return out.select(
        *BUS_KEY,
        *[F.col(f"_best.{c}").alias(c) for c in payload],
        F.col("_best._f").alias("file_path"),
        F.col("_best._l").alias("line_no"),
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bus_csv")


# ---------------------------------------------------------------- queries


def raw_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The landed CSV as a plain comma-separated source: no schema, no header, all text."""
    return raw_fields(_lines(spark, root))


def bus_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Every data line typed into tbl_Bus's declared columns, with its reject reason."""
    out = run_dir(spark, "bus_typed_read")
    return land_typed(_lines(spark, root), out).drop("line", "rejected")


def bus_datetime_parse(spark: SparkSession, root: str) -> DataFrame:
    """The three datetime columns of 8-field data lines, parsed with their declared formats."""
    p = _typed_projection(_lines(spark, root)).where(F.col("_fields") == 8)
    cols = ["gps_update", "created_utc", "modified_utc"]
    bad = [F.col(f"_raw_{c}").isNotNull() & F.col(f"_val_{c}").isNull() for c in cols]
    return text.fence(p.select(
        "file_path",
        "line_no",
        *[F.col(f"_val_{c}").alias(c) for c in cols],
        (~(bad[0] | bad[1] | bad[2])).alias("parse_ok"),
    ))


def constraint_violations(rows: DataFrame) -> DataFrame:
    """Tag rows that break tbl_Bus's NOT NULL key columns or its composite primary key."""
    return table_constraints(rows, BUS_TABLE, ["file_path", "line_no"])


def bus_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed rows that break the table definition's NOT NULL or key constraints."""
    return constraint_violations(valid_rows(_lines(spark, root)))


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines delivered more than once within one table path, with counts and files."""
    lines = _lines(spark, root).where(~is_header(F.col("line")))
    return (
        lines.groupBy(table_path(F.col("file_path")).alias("table_path"), "line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_path").alias("files"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
        .where("copies > 1")
    )


def bus_load_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table path: files, lines, headers, rejects, null and duplicate keys, time range."""
    lines = _lines(spark, root).withColumn("table_path", table_path(F.col("file_path")))
    counts = lines.groupBy("table_path").agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_header(F.col("line"))).alias("header_lines"),
    )
    # the checks below read their input several times; parse it once
    typed = cut_lineage(
        typed_lines(lines.drop("table_path")).select("file_path", "line_no", *BUS_KEY, "reject_reason")
    ).withColumn("table_path", table_path(F.col("file_path")))
    valid = typed.where(F.col("reject_reason").isNull())
    quality = typed.groupBy("table_path").agg(
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.min(F.when(F.col("reject_reason").isNull(), F.col("gps_update"))).alias("min_gps_update"),
        F.max(F.when(F.col("reject_reason").isNull(), F.col("gps_update"))).alias("max_gps_update"),
    )
    viol = (
        constraint_violations(valid.drop("table_path", "reject_reason"))
        .withColumn("table_path", table_path(F.col("file_path")))
        .groupBy("table_path")
        .agg(
            F.count_if(F.col("violation") == "null_key").alias("null_key_rows"),
            F.count_if(F.col("violation") == "duplicate_key").alias("duplicate_key_rows"),
        )
    )
    out = counts.join(quality, "table_path", "left").join(viol, "table_path", "left")
    return out.select(
        "table_path", "files", "lines", "header_lines",
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce("duplicate_key_rows", F.lit(0)).cast("bigint").alias("duplicate_key_rows"),
        "min_gps_update", "max_gps_update",
    )


def bus_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Keyed valid rows reduced to the winning version per (tracking_id, gps_update)."""
    return latest_version(keyed_rows(_lines(spark, root)))


def hot_vehicle_share(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Vehicles producing more than ``min_share`` of all valid readings (skew planning)."""
    rows = valid_rows(_lines(spark, root)).where(F.col("tracking_id").isNotNull())
    # one row per vehicle, checkpointed so the total and the shares both read it
    # and the lines are parsed once
    per = cut_lineage(rows.groupBy("tracking_id").agg(F.count(F.lit(1)).alias("readings")))
    total = per.select(F.sum("readings")).scalar()
    out = per.withColumn("share", F.col("readings") / total)
    return out.where(F.col("share") > F.lit(min_share)).select("tracking_id", "readings", "share")


def latest_vehicle_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's reading with the greatest GPS time (ties: modified, file, line)."""
    rows = keyed_rows(_lines(spark, root))
    best = F.max(
        F.struct(
            F.col("gps_update").alias("_g"),
            F.col("modified_utc").alias("_m"),
            F.col("file_path").alias("_f"),
            F.col("line_no").alias("_l"),
            "traction_battery", "battery_health", "range", "battery_charging_ind",
        )
    ).alias("b")
    return rows.groupBy("tracking_id").agg(best).select(
        "tracking_id",
        F.col("b._g").alias("gps_update"),
        F.col("b.traction_battery").alias("traction_battery"),
        F.col("b.battery_health").alias("battery_health"),
        F.col("b.range").alias("range"),
        F.col("b.battery_charging_ind").alias("battery_charging_ind"),
        F.col("b._f").alias("file_path"),
        F.col("b._l").alias("line_no"),
    )


def daily_battery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: readings, battery min/avg/max and the charging share (null without any indicator)."""
    rows = bus_latest_versions(spark, root)
    ind = F.col("battery_charging_ind")
    return rows.groupBy("tracking_id", F.to_date("gps_update").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("traction_battery").alias("min_battery"),
        F.avg(F.col("traction_battery").cast("double")).alias("avg_battery"),
        F.max("traction_battery").alias("max_battery"),
        F.try_divide(F.count_if(ind), F.count(ind)).alias("charging_share"),
    )


def charging_sessions(
    spark: SparkSession, root: str, bucket_seconds: int = 86400
) -> DataFrame:
    """Maximal runs of consecutive charging readings per vehicle.

    Readings with a null indicator are left out first; a session starts at a
    charging reading whose predecessor is not charging.  The predecessor comes from
    a bucketed lag, and the session number from a bucketed running count, so no
    vehicle with many readings is sorted whole in one task.
    """
    rows = bus_latest_versions(spark, root).where(F.col("battery_charging_ind").isNotNull())
    # the scans below read their input several times; parse it once
    rows = cut_lineage(rows.select("tracking_id", "gps_update", "traction_battery", "battery_charging_ind"))
    bucket = sequence.spread_bucket(rows, "tracking_id", sequence.time_bucket(F.col("gps_update"), bucket_seconds))
    rows = rows.withColumn("_bucket", bucket)
    order = ["gps_update"]
    with_prev = sequence.keyed_lag(
        rows, ["tracking_id"], order, "_bucket", {"battery_charging_ind": "_prev_ind"}
    )
    starts = with_prev.withColumn(
        "_start",
        (F.col("battery_charging_ind") & ~F.coalesce(F.col("_prev_ind"), F.lit(False))).cast("int"),
    )
    numbered = sequence.keyed_running_sum(starts, ["tracking_id"], order, "_bucket", "_start", "_session")
    on = numbered.where(F.col("battery_charging_ind"))
    return on.groupBy("tracking_id", "_session").agg(
        F.min("gps_update").alias("session_start"),
        F.max("gps_update").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("traction_battery", "gps_update").alias("battery_start"),
        F.max_by("traction_battery", "gps_update").alias("battery_end"),
    ).drop("_session")


def battery_health_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of battery health (per day) and its mean, per vehicle.

    Uses Spark's ``regr_slope`` on x centred by the vehicle-independent epoch, so
    the aggregate is combined map-side like any sum.
    """
    rows = bus_latest_versions(spark, root).where(F.col("battery_health").isNotNull())
    x = text.ntz_seconds(F.col("gps_update")) / F.lit(86400.0)
    y = F.col("battery_health").cast("double")
    return rows.groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.regr_slope(y, x).alias("slope_per_day"),
        F.avg(y).alias("mean_health"),
    )


#: Two literal readings appended by default, in declared column order.
MANUAL_READINGS = [
    (7000000001, "2024-03-15 12:00:00", "2024-03-15 12:00:00.000", None, 50.0, 90.0, 120, True),
    (7000000002, "2024-03-15 12:05:00", "2024-03-15 12:05:00.000", None, 60.5, 88.5, 200, False),
]


def append_rows(df: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Append literal rows by position, cast to ``df``'s column types; duplicates kept.

    The literals become a JVM-side inline table (no Python workers), cast field by
    field to the target types, so the union keeps ``df``'s schema exactly.
    """
    if not rows:
        return df
    fields = df.schema.fields
    structs = [
        F.struct(*[F.lit(None if v is None else str(v)).cast("string").alias(f"_c{i}") for i, v in enumerate(r)])
        for r in rows
    ]
    lit = df.sparkSession.range(1).select(F.inline(F.array(*structs)))
    lit = lit.select(
        *[F.col(f"_c{i}").try_cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]
    )
    return df.union(lit)


def append_manual_readings(
    spark: SparkSession, root: str, rows: Sequence[tuple] = tuple(MANUAL_READINGS)
) -> DataFrame:
    """All valid typed readings plus the given literal readings, in the typed schema."""
    typed = valid_rows(_lines(spark, root)).select(*BUS_NAMES)
    return append_rows(typed, rows)


def pending_paths(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Table paths not yet in the ledger (exact text), with their file and line counts."""
    per_path = lines.groupBy(table_path(F.col("file_path")).alias("table_path")).agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )
    done = ledger.select(F.col("file_path").alias("table_path")).distinct()
    return per_path.join(done, "table_path", "left_anti")


def pending_table_paths(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry table paths a resumable load still has to do, given the ledger."""
    return pending_paths(_lines(spark, root), read_table(spark, root, "load_ledger"))


def landing_delays(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per table path: how long after their GPS time readings landed, by their file's first arrival.

    A reading whose file has no logged arrival has no delay.  The percentiles are delays of
    actual readings, within a ten-thousandth of all ranks.
    """
    landed = arrivals.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    delay = text.seconds_between(F.col("gps_update"), F.col("landed_at"))
    rows = readings.join(landed, "file_path", "left").select(
        table_path(F.col("file_path")).alias("table_path"), delay.alias("delay")
    )
    return rows.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("delay").isNull()).alias("without_landing"),
        F.max("delay").alias("max_delay_seconds"),
        F.percentile_approx("delay", 0.5, 10000).alias("p50_delay_seconds"),
        F.percentile_approx("delay", 0.95, 10000).alias("p95_delay_seconds"),
    )


def ingest_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How late telemetry reaches the lake: delays from GPS time to landing, per table path."""
    readings = valid_rows(_lines(spark, root)).where(F.col("gps_update").isNotNull())
    return landing_delays(readings.select("file_path", "gps_update"), read_table(spark, root, "bus_files"))


def normalized_path(c: Column) -> Column:
    """A table path with case, trailing slashes and zero-padding of numbers ignored."""
    trimmed = F.regexp_replace(c, "/+$", "")
    return F.lower(F.regexp_replace(trimmed, "(^|[^0-9])0+([0-9])", "$1$2"))


def ledger_hygiene(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify ledger entries: 'exact' (names a table path as text), 'near_miss'
    (matches one only up to case, a trailing slash or zero-padding, with the
    path it was probably meant for), or 'unknown'.

    A near miss means a finished table path is still loaded again; the report
    shows which entry to correct.  Both sides are reduced to distinct paths
    before they are joined.
    """
    paths = lines.select(table_path(F.col("file_path")).alias("table_path")).distinct()
    entries = ledger.groupBy("file_path").agg(F.count(F.lit(1)).alias("entries"))
    exact = paths.select(F.col("table_path").alias("file_path"), F.lit(True).alias("_exact"))
    near = paths.groupBy(normalized_path(F.col("table_path")).alias("_n")).agg(
        F.min("table_path").alias("_suggested")
    )
    out = (
        entries.withColumn("_n", normalized_path(F.col("file_path")))
        .join(exact, "file_path", "left")
        .join(near, "_n", "left")
    )
    status = (
        F.when(F.col("_exact"), F.lit("exact"))
        .when(F.col("_suggested").isNotNull(), F.lit("near_miss"))
        .otherwise(F.lit("unknown"))
    )
    return out.select(
        F.col("file_path").alias("ledger_entry"),
        "entries",
        status.alias("status"),
        F.when(status == "near_miss", F.col("_suggested")).alias("suggested_path"),
    )


def ledger_hygiene_report(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries of the resumable load checked against the landed table paths."""
    return ledger_hygiene(_lines(spark, root), read_table(spark, root, "load_ledger"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: Typed telemetry lines (header lines dropped), as a CTE named ``typed``.
BUS_TYPED_CTE = r"""
split_lines AS (
  SELECT file_path, line_no, line, string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS p
  FROM bus_csv
  WHERE coalesce(regexp_replace(split_part(line, ',', 1), '^[\s\x{FEFF}]+|\s+$', '', 'g'), '') <> 'tracking_id'),
raw AS (
  SELECT file_path, line_no, line, len(p) AS n,
         nullif(trim(p[1]), '') AS r1, nullif(trim(p[2]), '') AS r2, nullif(trim(p[3]), '') AS r3,
         nullif(trim(p[4]), '') AS r4, nullif(trim(p[5]), '') AS r5, nullif(trim(p[6]), '') AS r6,
         nullif(trim(p[7]), '') AS r7, nullif(trim(p[8]), '') AS r8
  FROM split_lines),
vals AS (
  SELECT *,
    CASE WHEN regexp_full_match(r1, '[+-]?[0-9]+') THEN TRY_CAST(r1 AS BIGINT) END AS v1,
    CASE WHEN regexp_full_match(r2, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND TRY_CAST(substr(r2, 18, 2) AS INT) < 60
         THEN try_strptime(r2, '%Y-%m-%d %H:%M:%S') END AS v2,
    CASE WHEN regexp_full_match(r3, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?')
              AND TRY_CAST(substr(r3, 18, 2) AS INT) < 60
         THEN try_strptime(substr(r3, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_milliseconds(CAST(rpad(substr(regexp_extract(r3, '[.]([0-9]+)$', 1), 1, 3), 3, '0') AS INT)) END AS v3,
    CASE WHEN regexp_full_match(r4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?')
              AND TRY_CAST(substr(r4, 18, 2) AS INT) < 60
         THEN try_strptime(substr(r4, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_milliseconds(CAST(rpad(substr(regexp_extract(r4, '[.]([0-9]+)$', 1), 1, 3), 3, '0') AS INT)) END AS v4,
    CASE WHEN regexp_full_match(r5, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r5 AS FLOAT) END AS v5,
    CASE WHEN regexp_full_match(r6, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r6 AS FLOAT) END AS v6,
    CASE WHEN regexp_full_match(r7, '[+-]?[0-9]+') THEN TRY_CAST(r7 AS SMALLINT) END AS v7,
    CASE WHEN lower(r8) IN ('1', 'true') THEN true WHEN lower(r8) IN ('0', 'false') THEN false END AS v8
  FROM raw),
reasoned AS (
  SELECT *, CASE WHEN n <> 8 THEN 'field_count'
      WHEN r1 IS NOT NULL AND v1 IS NULL THEN 'tracking_id'
      WHEN r2 IS NOT NULL AND v2 IS NULL THEN 'gps_update'
      WHEN r3 IS NOT NULL AND v3 IS NULL THEN 'created_utc'
      WHEN r4 IS NOT NULL AND v4 IS NULL THEN 'modified_utc'
      WHEN r5 IS NOT NULL AND v5 IS NULL THEN 'traction_battery'
      WHEN r6 IS NOT NULL AND v6 IS NULL THEN 'battery_health'
      WHEN r7 IS NOT NULL AND v7 IS NULL THEN 'range'
      WHEN r8 IS NOT NULL AND v8 IS NULL THEN 'battery_charging_ind' END AS reject_reason
  FROM vals),
typed AS (
  SELECT file_path, line_no,
    CASE WHEN reject_reason IS NULL THEN v1 END AS tracking_id,
    CASE WHEN reject_reason IS NULL THEN v2 END AS gps_update,
    CASE WHEN reject_reason IS NULL THEN v3 END AS created_utc,
    CASE WHEN reject_reason IS NULL THEN v4 END AS modified_utc,
    CASE WHEN reject_reason IS NULL THEN v5 END AS traction_battery,
    CASE WHEN reject_reason IS NULL THEN v6 END AS battery_health,
    CASE WHEN reject_reason IS NULL THEN v7 END AS range,
    CASE WHEN reject_reason IS NULL THEN v8 END AS battery_charging_ind,
    reject_reason
  FROM reasoned),
valid AS (SELECT * EXCLUDE (reject_reason) FROM typed WHERE reject_reason IS NULL),
keyed AS (SELECT * FROM valid WHERE tracking_id IS NOT NULL AND gps_update IS NOT NULL),
merged AS (
  SELECT tracking_id, gps_update,
    (list(created_utc ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS created_utc,
    (list(modified_utc ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS modified_utc,
    (list(traction_battery ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS traction_battery,
    (list(battery_health ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS battery_health,
    (list(range ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS range,
    (list(battery_charging_ind ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS battery_charging_ind,
    (list(file_path ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS file_path,
    (list(line_no ORDER BY coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS line_no
  FROM keyed GROUP BY tracking_id, gps_update)
"""

RAW_CSV_SCAN_SQL = """
SELECT file_path, line_no,
  nullif(p[1], '') AS c0, nullif(p[2], '') AS c1, nullif(p[3], '') AS c2, nullif(p[4], '') AS c3,
  nullif(p[5], '') AS c4, nullif(p[6], '') AS c5, nullif(p[7], '') AS c6, nullif(p[8], '') AS c7
FROM (SELECT file_path, line_no, string_split(line, ',') AS p FROM bus_csv)
"""

BUS_TYPED_READ_SQL = "WITH" + BUS_TYPED_CTE + "SELECT * FROM typed"

BUS_DATETIME_PARSE_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT file_path, line_no, v2 AS gps_update, v3 AS created_utc, v4 AS modified_utc,
       NOT ((r2 IS NOT NULL AND v2 IS NULL) OR (r3 IS NOT NULL AND v3 IS NULL) OR (r4 IS NOT NULL AND v4 IS NULL)) AS parse_ok
FROM vals WHERE n = 8
"""

_VIOLATIONS_CTE = """,
violations AS (
  SELECT file_path, line_no, tracking_id, gps_update, 'null_key' AS violation, NULL::BIGINT AS key_rows
  FROM valid WHERE tracking_id IS NULL OR gps_update IS NULL
  UNION ALL
  SELECT file_path, line_no, tracking_id, gps_update, 'duplicate_key',
         count(*) OVER (PARTITION BY tracking_id, gps_update) AS key_rows
  FROM valid WHERE tracking_id IS NOT NULL AND gps_update IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY tracking_id, gps_update) > 1)
"""

BUS_CONSTRAINT_VIOLATIONS_SQL = "WITH" + BUS_TYPED_CTE + _VIOLATIONS_CTE + "SELECT * FROM violations"

REDELIVERED_LINES_SQL = r"""
SELECT regexp_replace(file_path, '/[^/]*$', '') AS table_path, line, count(*)::BIGINT AS copies,
       count(DISTINCT file_path)::BIGINT AS files, min(file_path) AS first_file, max(file_path) AS last_file
FROM bus_csv
WHERE coalesce(regexp_replace(split_part(line, ',', 1), '^[\s\x{FEFF}]+|\s+$', '', 'g'), '') <> 'tracking_id'
GROUP BY 1, 2 HAVING count(*) > 1
"""

BUS_LOAD_QUALITY_REPORT_SQL = "WITH" + BUS_TYPED_CTE + _VIOLATIONS_CTE + r""",
base AS (
  SELECT regexp_replace(file_path, '/[^/]*$', '') AS table_path, count(DISTINCT file_path)::BIGINT AS files,
         count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE coalesce(regexp_replace(split_part(line, ',', 1), '^[\s\x{FEFF}]+|\s+$', '', 'g'), '') = 'tracking_id')::BIGINT AS header_lines
  FROM bus_csv GROUP BY 1),
q AS (
  SELECT regexp_replace(file_path, '/[^/]*$', '') AS table_path,
         count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
         min(gps_update) FILTER (WHERE reject_reason IS NULL) AS min_gps_update,
         max(gps_update) FILTER (WHERE reject_reason IS NULL) AS max_gps_update
  FROM typed GROUP BY 1),
v AS (
  SELECT regexp_replace(file_path, '/[^/]*$', '') AS table_path,
         count(*) FILTER (WHERE violation = 'null_key')::BIGINT AS null_key_rows,
         count(*) FILTER (WHERE violation = 'duplicate_key')::BIGINT AS duplicate_key_rows
  FROM violations GROUP BY 1)
SELECT base.table_path, files, lines, header_lines, coalesce(rejected, 0)::BIGINT AS rejected,
       coalesce(null_key_rows, 0)::BIGINT AS null_key_rows, coalesce(duplicate_key_rows, 0)::BIGINT AS duplicate_key_rows,
       min_gps_update, max_gps_update
FROM base LEFT JOIN q USING (table_path) LEFT JOIN v USING (table_path)
"""

BUS_INCREMENTAL_MERGE_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, gps_update, created_utc, modified_utc, traction_battery, battery_health, range,
       battery_charging_ind, file_path, line_no FROM merged
"""

HOT_VEHICLE_SHARE_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, count(*)::BIGINT AS readings,
       count(*)::DOUBLE / (SELECT count(*) FROM valid WHERE tracking_id IS NOT NULL) AS share
FROM valid WHERE tracking_id IS NOT NULL GROUP BY tracking_id
HAVING count(*)::DOUBLE / (SELECT count(*) FROM valid WHERE tracking_id IS NOT NULL) > 0.01
"""

LATEST_VEHICLE_READING_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, max(gps_update) AS gps_update,
  (list(traction_battery ORDER BY gps_update, coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS traction_battery,
  (list(battery_health ORDER BY gps_update, coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS battery_health,
  (list(range ORDER BY gps_update, coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS range,
  (list(battery_charging_ind ORDER BY gps_update, coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS battery_charging_ind,
  (list(file_path ORDER BY gps_update, coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS file_path,
  (list(line_no ORDER BY gps_update, coalesce(modified_utc, TIMESTAMP '0001-01-01'), file_path, line_no))[-1] AS line_no
FROM keyed GROUP BY tracking_id
"""

DAILY_BATTERY_SUMMARY_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, CAST(gps_update AS DATE) AS day, count(*)::BIGINT AS readings,
       min(traction_battery) AS min_battery, avg(traction_battery::DOUBLE) AS avg_battery,
       max(traction_battery) AS max_battery,
       CASE WHEN count(battery_charging_ind) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE battery_charging_ind)::DOUBLE / count(battery_charging_ind) END AS charging_share
FROM merged GROUP BY ALL
"""

CHARGING_SESSIONS_SQL = "WITH" + BUS_TYPED_CTE + """,
r AS (SELECT tracking_id, gps_update, traction_battery, battery_charging_ind AS on_,
             lag(battery_charging_ind) OVER (PARTITION BY tracking_id ORDER BY gps_update) AS prev
      FROM merged WHERE battery_charging_ind IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN on_ AND NOT coalesce(prev, false) THEN 1 ELSE 0 END)
                OVER (PARTITION BY tracking_id ORDER BY gps_update) AS sid FROM r)
SELECT tracking_id, min(gps_update) AS session_start, max(gps_update) AS session_end, count(*)::BIGINT AS readings,
       (list(traction_battery ORDER BY gps_update))[1] AS battery_start, (list(traction_battery ORDER BY gps_update))[-1] AS battery_end
FROM s WHERE on_ GROUP BY tracking_id, sid
"""

BATTERY_HEALTH_SLOPE_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, count(*)::BIGINT AS readings,
       regr_slope(battery_health::DOUBLE, epoch_us(gps_update) / 86400000000.0) AS slope_per_day,
       avg(battery_health::DOUBLE) AS mean_health
FROM merged WHERE battery_health IS NOT NULL GROUP BY tracking_id
"""

PENDING_TABLE_PATHS_SQL = """
SELECT regexp_replace(file_path, '/[^/]*$', '') AS table_path, count(DISTINCT file_path)::BIGINT AS files,
       count(*)::BIGINT AS lines
FROM bus_csv GROUP BY 1
HAVING regexp_replace(file_path, '/[^/]*$', '') NOT IN (SELECT file_path FROM load_ledger)
"""

APPEND_MANUAL_READINGS_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, gps_update, created_utc, modified_utc, traction_battery, battery_health, range, battery_charging_ind
FROM valid
UNION ALL
SELECT * FROM (VALUES
  (7000000001::BIGINT, TIMESTAMP '2024-03-15 12:00:00', TIMESTAMP '2024-03-15 12:00:00.000', NULL::TIMESTAMP,
   50.0::FLOAT, 90.0::FLOAT, 120::SMALLINT, true),
  (7000000002::BIGINT, TIMESTAMP '2024-03-15 12:05:00', TIMESTAMP '2024-03-15 12:05:00.000', NULL::TIMESTAMP,
   60.5::FLOAT, 88.5::FLOAT, 200::SMALLINT, false))
"""

RESUMABLE_TABLE_LOAD_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT regexp_replace(file_path, '/[^/]*$', '') AS table_path, file_path, line_no, tracking_id, gps_update,
       created_utc, modified_utc, traction_battery, battery_health, range, battery_charging_ind
FROM valid WHERE regexp_replace(file_path, '/[^/]*$', '') NOT IN (SELECT file_path FROM load_ledger)
"""

TYPED_CSV_DATABASE_EXPORT_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, gps_update,
  (list(created_utc ORDER BY file_path, line_no))[-1] AS created_utc, (list(modified_utc ORDER BY file_path, line_no))[-1] AS modified_utc,
  (list(traction_battery ORDER BY file_path, line_no))[-1] AS traction_battery,
  (list(battery_health ORDER BY file_path, line_no))[-1] AS battery_health,
  (list(range ORDER BY file_path, line_no))[-1] AS range,
  (list(battery_charging_ind ORDER BY file_path, line_no))[-1] AS battery_charging_ind
FROM keyed GROUP BY tracking_id, gps_update
"""

CROSS_SOURCE_VEHICLE_ACTIVITY_SQL = "WITH" + BUS_TYPED_CTE + """,
rd AS (SELECT tracking_id, CAST(gps_update AS DATE) AS day, count(*) AS n FROM merged GROUP BY ALL),
fr AS (SELECT tracking_id, CAST(recorded_at AS DATE) AS day, count(*) AS n FROM can_frames
       WHERE tracking_id IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(rd.tracking_id, fr.tracking_id) AS tracking_id, coalesce(rd.day, fr.day) AS day,
       coalesce(rd.n, 0)::BIGINT AS readings, coalesce(fr.n, 0)::BIGINT AS frames,
       CASE WHEN rd.n > 0 AND fr.n > 0 THEN 'both' WHEN rd.n > 0 THEN 'csv_only' ELSE 'frames_only' END AS source
FROM rd FULL OUTER JOIN fr ON rd.tracking_id = fr.tracking_id AND rd.day = fr.day
"""

IDLE_VEHICLES_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT tracking_id, vin, fleet_code, model FROM vehicles
WHERE lower(trim(status)) = 'active'
  AND tracking_id NOT IN (SELECT tracking_id FROM can_frames WHERE tracking_id IS NOT NULL)
  AND tracking_id NOT IN (SELECT tracking_id FROM valid WHERE tracking_id IS NOT NULL)
"""

BOOKMARKED_CSV_INGEST_SQL = "WITH" + BUS_TYPED_CTE + """
SELECT file_path, line_no, tracking_id, gps_update, created_utc, modified_utc, traction_battery, battery_health,
       range, battery_charging_ind
FROM valid
"""

LEDGER_HYGIENE_REPORT_SQL = r"""
WITH paths AS (SELECT DISTINCT regexp_replace(file_path, '/[^/]*$', '') AS table_path FROM bus_csv),
norm AS (SELECT lower(regexp_replace(regexp_replace(table_path, '/+$', ''), '(^|[^0-9])0+([0-9])', '\1\2', 'g')) AS n,
                min(table_path) AS suggested FROM paths GROUP BY 1),
led AS (SELECT file_path, count(*)::BIGINT AS entries,
               lower(regexp_replace(regexp_replace(file_path, '/+$', ''), '(^|[^0-9])0+([0-9])', '\1\2', 'g')) AS n
        FROM load_ledger GROUP BY file_path)
SELECT led.file_path AS ledger_entry, entries,
       CASE WHEN led.file_path IN (SELECT table_path FROM paths) THEN 'exact'
            WHEN norm.suggested IS NOT NULL THEN 'near_miss' ELSE 'unknown' END AS status,
       CASE WHEN led.file_path NOT IN (SELECT table_path FROM paths) THEN norm.suggested END AS suggested_path
FROM led LEFT JOIN norm USING (n)
"""

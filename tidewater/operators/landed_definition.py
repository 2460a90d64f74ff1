"""The table definition that landed CSV files imply, so that nobody has to write it by hand.

Every field of every data line is tested against each type in one scan.  The counts are
combined before the shuffle, so what moves is one row per column and number of fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.bus import BOM, is_header
from tidewater.session import read_table

#: Tests of a non-empty value ``v``, the narrowest type first; a column gets the first that fits.
TYPE_TESTS = {
    "BOOLEAN": "lower(v) IN ('0', '1', 'true', 'false')",
    "INT2": r"v RLIKE r'^[+-]?[0-9]+\z' AND try_cast(v AS SMALLINT) IS NOT NULL",
    "INT8": r"v RLIKE r'^[+-]?[0-9]+\z' AND try_cast(v AS BIGINT) IS NOT NULL",
    "REAL4": r"v RLIKE r'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z' AND abs(try_cast(v AS FLOAT)) < CAST('Infinity' AS FLOAT)",
    "DATETIME": (
        r"v RLIKE r'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?\z' "
        "AND try_cast(substr(v, 1, 19) AS TIMESTAMP_NTZ) IS NOT NULL"
    ),
}
#: Percent of the non-empty values that must fit a column's type.
LEAST_FIT = 99


def infer_definition(lines: DataFrame, least_fit: int = LEAST_FIT) -> DataFrame:
    """One row per column of the table that ``lines`` (``file_path, line_no, line``) hold.

    The table has as many columns as most data lines have fields (ties: more); other lines
    are ignored.  Returns ``position`` (from 1), ``column_name`` from the first header line,
    ``column_type``, ``scale`` (most frequent number of fraction digits of a DATETIME, ties:
    more), ``empty_values`` and ``misfits`` (non-empty values that do not fit the type).
    A column without values is a STRING; without data lines there are no rows.
    """
    def fields(line: str):
        return F.split(F.regexp_replace(line, rf"^[\s{BOM}]+", ""), ",", -1)

    data = lines.where(~is_header(F.col("line"))).select(fields("line").alias("parts"))
    values = data.select(F.size("parts").alias("width"), F.posexplode("parts").alias("position", "part"))
    values = values.select("width", "position", F.trim("part").alias("v"))
    tested = values.select("width", "position", "v", *[F.expr(test).alias(t) for t, test in TYPE_TESTS.items()])
    digits = F.when(F.col("DATETIME"), F.greatest(F.char_length("v") - 20, F.lit(0)))
    counted = tested.groupBy("width", "position").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("v") == "").alias("empty_values"),
        *[F.count_if(t).alias(t) for t in TYPE_TESTS],
        F.array_max(F.array(*[F.struct(F.count_if(digits == n).alias("n"), F.lit(n).alias("scale")) for n in range(10)]))["scale"].alias("digits"),
    )
    columns = F.collect_list(F.struct("position", "lines", "empty_values", *TYPE_TESTS, "digits"))
    widths = counted.groupBy("width").agg(F.max("lines").alias("lines"), columns.alias("columns"))
    table = widths.agg(F.max_by("columns", F.struct("lines", "width")).alias("columns")).select(F.inline("columns"))

    filled = F.col("lines") - F.col("empty_values")
    column_type, misfits = F.when(filled == 0, "STRING"), F.when(filled == 0, 0)
    for t in TYPE_TESTS:
        fits = F.col(t) * 100 >= filled * least_fit
        column_type, misfits = column_type.when(fits, t), misfits.when(fits, filled - F.col(t))
    typed = table.select(
        "position", column_type.otherwise("STRING").alias("column_type"), "digits", "empty_values",
        misfits.otherwise(0).cast("bigint").alias("misfits"),
    )
    header = lines.where(is_header(F.col("line"))).agg(F.min(F.struct("file_path", "line_no", "line")).alias("first"))
    names = header.select(F.posexplode(fields("first.line")).alias("position", "name"))
    return typed.join(names, "position", "left").select(
        (F.col("position") + 1).alias("position"), F.nullif(F.trim("name"), F.lit("")).alias("column_name"), "column_type",
        F.when(F.col("column_type") == "DATETIME", F.col("digits")).alias("scale"), "empty_values", "misfits",
    )


def landed_table_definition(spark: SparkSession, root: str) -> DataFrame:
    """The definition of the landed telemetry table, derived from its lines."""
    return infer_definition(read_table(spark, root, "bus_csv"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LANDED_TABLE_DEFINITION_SQL = r"""
WITH marked AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '^[\s\x{FEFF}]+', ''), ',') AS p FROM bus_csv),
header AS (SELECT p FROM marked WHERE trim(p[1]) = 'tracking_id' ORDER BY file_path, line_no LIMIT 1),
data AS (SELECT p, len(p) AS n FROM marked WHERE trim(p[1]) <> 'tracking_id'),
width AS (SELECT n FROM data GROUP BY n ORDER BY count(*) DESC, n DESC LIMIT 1),
v AS (SELECT unnest(range(1, n + 1)) AS position, trim(unnest(p)) AS v FROM data WHERE n = (SELECT n FROM width)),
t AS (
  SELECT position, v, lower(v) IN ('0', '1', 'true', 'false') AS b,
         regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS SMALLINT) IS NOT NULL AS i2,
         regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL AS i8,
         regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND isfinite(TRY_CAST(v AS FLOAT)) AS r4,
         regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?') AND TRY_CAST(v[:19] AS TIMESTAMP) IS NOT NULL AS dt
  FROM v),
digits AS (
  SELECT position, max({'n': n, 'scale': scale}).scale AS scale
  FROM (SELECT position, greatest(len(v) - 20, 0) AS scale, count(*) AS n FROM t WHERE dt GROUP BY 1, 2) GROUP BY position),
c AS (
  SELECT position, count(*) FILTER (v = '') AS empty_values, count(*) FILTER (v <> '') AS filled,
         [count(*) FILTER (b), count(*) FILTER (i2), count(*) FILTER (i8), count(*) FILTER (r4), count(*) FILTER (dt), filled] AS fits
  FROM t GROUP BY position),
chosen AS (SELECT *, CASE WHEN filled = 0 THEN 6 ELSE list_position([100 * f >= 99 * filled FOR f IN fits], true) END AS k FROM c)
SELECT position::INTEGER AS position, (SELECT nullif(trim(p[position]), '') FROM header) AS column_name,
       ['BOOLEAN', 'INT2', 'INT8', 'REAL4', 'DATETIME', 'STRING'][k] AS column_type,
       CASE WHEN k = 5 THEN scale END::INTEGER AS scale, empty_values, filled - fits[k] AS misfits
FROM chosen LEFT JOIN digits USING (position)
"""

"""Declared table definitions and strict typing of text fields by them.

A definition lists columns in file order with a declared type, nullability, a
primary-key flag, a date format and a fractional scale.  The JSON form keeps
flags and counts as strings (``"false"``, ``"3"``); the YAML form uses booleans
and numbers.  Both load into the same :class:`TableDef`.

Typing is strict: a non-empty text that does not parse as its declared type
gives null and names the column in ``reject_reason``; an empty field is null and
never rejects.  NOT NULL and key constraints are checked separately
(:func:`constraint_violations`), since a missing value is a different fault from
an unparseable one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import text

#: Declared column types and the Spark type each is read into.
DECLARED_TYPES = {
    "INT1": "tinyint",
    "INT2": "smallint",
    "INT4": "int",
    "INT8": "bigint",
    "REAL4": "float",
    "REAL8": "double",
    "BOOLEAN": "boolean",
    "DATETIME": "timestamp_ntz",
    "DATE": "date",
    "STRING": "string",
    "NVARCHAR": "string",
    "VARCHAR": "string",
}

_SPARK_TYPES = {
    "tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(), "string": T.StringType(),
}

#: Date-format letters and the calendar field each stands for.
_FORMAT_FIELDS = {"y": "year", "Y": "year", "M": "month", "d": "day", "H": "hour", "m": "minute", "s": "second"}


def _flag(v, default: bool) -> bool:
    if v is None:
        return default
    if isinstance(v, bool):
        return v
    return str(v).strip().lower() == "true"


def _int(v) -> int | None:
    return None if v is None or str(v).strip() == "" else int(str(v).strip())


@dataclass(frozen=True)
class ColumnDef:
    """One declared column."""

    name: str
    type: str
    nullable: bool = True
    key: bool = False
    date_format: str | None = None
    scale: int | None = None

    @property
    def spark_type(self) -> str:
        base = re.sub(r"\(.*\)$", "", self.type.strip().upper())
        if base not in DECLARED_TYPES:
            raise ValueError(f"column {self.name}: unknown declared type {self.type!r}")
        return DECLARED_TYPES[base]


@dataclass(frozen=True)
class TableDef:
    """A declared table: name, folder, owner and its columns in file order."""

    name: str
    columns: tuple[ColumnDef, ...]
    path: str | None = None
    owner: str | None = None
    extras: Mapping = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key(self) -> list[str]:
        return [c.name for c in self.columns if c.key]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def schema(self) -> T.StructType:
        """The Spark schema, with each column's declaration kept in its metadata."""
        fields = []
        for c in self.columns:
            meta = {"declared_type": c.type, "key": c.key, "declared_nullable": c.nullable}
            if c.date_format:
                meta["date_format"] = c.date_format
            if c.scale is not None:
                meta["scale"] = c.scale
            fields.append(T.StructField(c.name, _SPARK_TYPES[c.spark_type], True, meta))
        return T.StructType(fields)


def from_json_document(doc: Mapping) -> list[TableDef]:
    """Definitions from the JSON form: ``Tables`` of ``TableColumns`` with string flags."""
    out = []
    for t in doc.get("Tables", []):
        cols = tuple(
            ColumnDef(
                name=c["ColumnName"],
                type=c["ColumnType"],
                nullable=_flag(c.get("ColumnNullable"), True),
                key=_flag(c.get("ColumnIsPk"), False),
                date_format=c.get("ColumnDateFormat"),
                scale=_int(c.get("ColumnScale")),
            )
            for c in t.get("TableColumns", [])
        )
        out.append(TableDef(t["TableName"], cols, t.get("TablePath"), t.get("TableOwner")))
    return out


def from_yaml_definition(d: Mapping) -> TableDef:
    """A definition from the YAML form: ``TableName`` and ``TableDefinition.Columns``."""
    body = d.get("TableDefinition", d)
    cols = tuple(
        ColumnDef(
            name=c["Name"],
            type=str(c["Type"]),
            nullable=_flag(c.get("IsNullable"), True),
            key=_flag(c.get("IsPk"), False),
            date_format=c.get("DateFormat"),
            scale=_int(c.get("Scale")),
        )
        for c in body["Columns"]
    )
    return TableDef(d.get("TableName") or body.get("TableName"), cols, d.get("TablePath"), d.get("TableOwner"))


# ---------------------------------------------------------------- typing


@dataclass(frozen=True)
class _DateShape:
    regex: str
    fields: tuple[tuple[str, int, int], ...]  # (calendar field, 1-based offset, width)
    length: int  # characters before an optional fraction
    fraction: bool


def date_shape(fmt: str) -> _DateShape:
    """A validating regex and the fixed positions of the calendar fields of a format.

    Letters y/Y, M, d, H, m, s are digit fields (their count is the width);
    a trailing ``.F`` (or ``.f``, ``.S`` runs) is an optional 1-9 digit fraction;
    anything else is a literal.  Every field has a fixed width, so each sits at a
    fixed offset and is cut with ``substr``; formats without separators work too.
    """
    body, fraction = fmt, False
    m = re.search(r"\.(F+|f+|S+)$", fmt)
    if m:
        body, fraction = fmt[: m.start()], True
    parts, fields, pos = [], [], 1
    for run in re.finditer(r"([yYMdHms])\1*|.", body):
        tok = run.group(0)
        if tok[0] in _FORMAT_FIELDS and tok == tok[0] * len(tok):
            parts.append(r"\d{%d}" % len(tok))
            fields.append((_FORMAT_FIELDS[tok[0]], pos, len(tok)))
        else:
            parts.append(re.escape(tok))
        pos += len(tok)
    regex = "^" + "".join(parts) + (r"(\.\d{1,9})?" if fraction else "") + "$"
    return _DateShape(regex, tuple(fields), pos - 1, fraction)


def _datetime_sql(raw: str, shape: _DateShape, scale: int | None, as_date: bool) -> str:
    """SQL building a TIMESTAMP_NTZ (or DATE) from text ``raw`` of the given shape."""
    pos = {f: (o, w) for f, o, w in shape.fields}

    def item(f: str, default: str) -> str:
        return f"try_cast(substr({raw}, {pos[f][0]}, {pos[f][1]}) AS INT)" if f in pos else default

    y, mo, d = item("year", "NULL"), item("month", "1"), item("day", "1")
    if as_date:
        value = f"try_cast(try_make_timestamp_ntz({y}, {mo}, {d}, 0, 0, 0) AS DATE)"
    else:
        h, mi = item("hour", "0"), item("minute", "0")
        s = f"substr({raw}, {pos['second'][0]}, {pos['second'][1]})" if "second" in pos else "'0'"
        digits = 6 if scale is None else min(max(scale, 0), 6)
        frac = f"substr({raw}, {shape.length + 2}, {digits})" if shape.fraction else "''"
        sec = f"try_cast(concat({s}, '.', rpad({frac}, 6, '0')) AS DECIMAL(8,6))"
        ts = f"try_make_timestamp_ntz({y}, {mo}, {d}, {h}, {mi}, {sec})"
        value = f"CASE WHEN try_cast({s} AS INT) < 60 THEN {ts} END"
    regex = shape.regex.replace("\\", "\\\\").replace("'", "\\'")
    return f"CASE WHEN {raw} RLIKE '{regex}' THEN {value} END"


def _typed_expr(col: ColumnDef, raw: str) -> Column:
    t = col.spark_type
    if t in ("tinyint", "smallint", "int", "bigint"):
        c = text._q(raw)
        return F.expr(rf"CASE WHEN {c} RLIKE '^[+-]?[0-9]+$' THEN try_cast({c} AS {t.upper()}) END")
    if t in ("float", "double"):
        c = text._q(raw)
        return F.expr(
            rf"CASE WHEN {c} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$' "
            rf"THEN try_cast({c} AS {t.upper()}) END"
        )
    if t == "boolean":
        return text.flag(raw)
    if t in ("timestamp_ntz", "date"):
        shape = date_shape(col.date_format or ("yyyy-MM-dd" if t == "date" else "yyyy-MM-dd HH:mm:ss"))
        return F.expr(_datetime_sql(text._q(raw), shape, col.scale, t == "date"))
    return F.col(raw)


def typed_projection(df: DataFrame, table: TableDef, fields: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, the field count, and per column its text (``_raw_<name>``)
    and typed value (``_val_<name>``), null where non-empty text does not parse.

    Two projections: cut and trim the fields, then type them.  Each field column
    is used more than once, so Catalyst keeps the steps apart and every field is
    cut once per row.
    """
    cols = table.columns
    raw = {c.name: text.blank_to_null(F.try_element_at(F.col(fields), F.lit(i + 1))) for i, c in enumerate(cols)}
    step = df.select(
        *keep,
        F.size(fields).alias("_fields"),
        *[raw[c.name].alias(f"_raw_{c.name}") for c in cols],
    )
    return step.select(
        *keep,
        "_fields",
        *[f"_raw_{c.name}" for c in cols],
        *[_typed_expr(c, f"_raw_{c.name}").alias(f"_val_{c.name}") for c in cols],
    )


def type_fields(
    df: DataFrame, table: TableDef, fields: str, keep: Sequence[str], after: Sequence[str] = ()
) -> DataFrame:
    """Type the text fields of each row by ``table``.

    ``fields`` names an array column of raw text fields in declared order.  The
    result has the ``keep`` columns, one typed column per declared column,
    ``reject_reason`` and then the ``after`` columns.  The reason is
    'field_count' unless the row has exactly as many fields as columns, else the
    first column whose non-empty text does not parse, else null.  Rejected rows
    carry null typed columns.  Fields are trimmed; empty is null.
    """
    cols = table.columns
    step = typed_projection(df, table, fields, [*keep, *after])
    reason = F.when(F.col("_fields") != len(cols), F.lit("field_count"))
    for c in cols:
        reason = reason.when(F.col(f"_raw_{c.name}").isNotNull() & F.col(f"_val_{c.name}").isNull(), F.lit(c.name))
    ok = reason.isNull()
    row = F.struct(
        *[F.col(k) for k in keep],
        *[F.when(ok, F.col(f"_val_{c.name}")).cast(c.spark_type).alias(c.name) for c in cols],
        reason.alias("reject_reason"),
        *[F.col(k) for k in after],
    )
    # the generator fences later filters on the reason (see text.fence)
    return step.select(F.inline(F.array(row)))


def constraint_violations(rows: DataFrame, table: TableDef, ids: Sequence[str]) -> DataFrame:
    """Rows that break the definition's NOT NULL columns or its primary key.

    A row with a null NOT NULL or key column is 'null_key' (not also a duplicate);
    every row of a key seen more than once is 'duplicate_key' with ``key_rows``.
    Duplicates are found with a grouped count joined back on the key, and only
    keys seen more than once take part in the join.
    """
    key = table.key
    required = list(dict.fromkeys(key + table.not_null))
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    shown = [*ids, *key]
    nulls = rows.where(missing).select(
        *shown, F.lit("null_key").alias("violation"), F.lit(None).cast("bigint").alias("key_rows")
    )
    if not key:
        return nulls
    keyed = rows.where(~missing)
    dup = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("key_rows")).where("key_rows > 1")
    dups = keyed.join(dup, key).select(*shown, F.lit("duplicate_key").alias("violation"), "key_rows")
    return nulls.unionByName(dups)


# ---------------------------------------------------------------- file sources


def csv_scan(spark, paths, schema=None, **options) -> DataFrame:
    """Read CSV files as given: by default no header and every column as text."""
    reader = spark.read.options(**{"header": "false", **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def typed_text_lines(lines: DataFrame, table: TableDef, delimiter: str = ",") -> DataFrame:
    """Type ``file_path, line`` rows of delimited text by ``table``.

    Lines are split on ``delimiter`` (no quoting); a header line (first field,
    without a byte-order mark and blanks, equal to the first column's name)
    gives no row.  The result has ``file_path``, the typed columns,
    ``reject_reason`` and the raw ``line``.
    """
    sep = re.escape(delimiter)
    first = F.regexp_replace(F.split("line", sep, -1)[0], "^[\\s\ufeff]+|\\s+$", "")
    lines = lines.where(F.coalesce(first != F.lit(table.columns[0].name), F.lit(True)))
    parts = F.split(F.regexp_replace("line", "^\ufeff", ""), sep, -1)
    return type_fields(
        lines.select("file_path", "line", parts.alias("_parts")), table, "_parts", ["file_path"], ["line"]
    )


def csv_typed_scan(spark, paths, table: TableDef, delimiter: str = ",") -> DataFrame:
    """Read delimited text files into the declared columns and types, with reject reasons.

    Lines are read as text (no quoting, as the landed files have none) and
    typed by :func:`typed_text_lines`; ``file_path`` and the raw ``line`` are
    kept, so rejects can be quarantined with their text.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    return typed_text_lines(lines, table, delimiter)

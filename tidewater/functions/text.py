"""Strict parsing of text fields into typed columns.

Each function returns a Column that is null where the text does not parse, so a
caller can tell a bad value (text present, result null) from a missing one.
Times are built with ``try_make_timestamp_ntz`` from the digits themselves, so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:?\d{2})$"


def _q(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(c: Column) -> Column:
    """Trim blanks; an empty result becomes null."""
    return F.nullif(F.trim(c), F.lit(""))


def flag(name: str) -> Column:
    """'1'/'true' is true and '0'/'false' is false, case ignored; else null."""
    c = _q(name)
    return F.expr(
        f"CASE WHEN lower({c}) IN ('1', 'true') THEN true "
        f"WHEN lower({c}) IN ('0', 'false') THEN false END"
    )


def _from_parts_sql(parts: str, fraction_digits: int) -> str:
    """SQL for a TIMESTAMP_NTZ from [year, month, day, hour, minute, second, fraction?]."""
    p = parts

    def item(i: int) -> str:
        return f"try_cast(get({p}, {i}) AS INT)"

    frac = f"rpad(substr(coalesce(get({p}, 6), ''), 1, {fraction_digits}), 6, '0')"
    sec = f"try_cast(concat(get({p}, 5), '.', {frac}) AS DECIMAL(8,6))"
    ts = (
        f"try_make_timestamp_ntz({item(0)}, {item(1)}, {item(2)}, {item(3)}, {item(4)}, {sec})"
    )
    return f"CASE WHEN {item(5)} < 60 THEN {ts} END"


def with_iso_utc(df: DataFrame, src: Column, out: str) -> DataFrame:
    """Add ``out``: ISO-8601 text such as 2024-03-05T12:00:00Z as UTC TIMESTAMP_NTZ.

    A numeric offset such as +02:00 is applied; text of any other shape gives null.
    """
    tmp = f"_{out}_iso"
    parts = F.struct(
        F.concat(
            F.split(F.substring(src, 1, 19), "[-T:]", -1),
            F.array(F.regexp_extract(src, r"^.{19}\.(\d+)", 1)),
        ).alias("p"),
        F.regexp_replace(F.regexp_extract(src, r"(Z|[+-]\d{2}:?\d{2})$", 1), ":", "").alias("z"),
    )
    df = df.withColumn(tmp, F.when(src.rlike(_ISO), parts))
    t = _q(tmp)
    local = _from_parts_sql(f"{t}.p", 6)
    z = f"{t}.z"
    minutes = f"(try_cast(substr({z}, 2, 2) AS INT) * 60 + try_cast(substr({z}, 4, 2) AS INT))"
    offset = f"CASE WHEN {z} = 'Z' THEN 0 WHEN substr({z}, 1, 1) = '-' THEN -{minutes} ELSE {minutes} END"
    local_ts, minutes_off = F.expr(local), F.expr(offset)
    shifted = epoch_micros(local_ts) - minutes_off.cast("bigint") * F.lit(60_000_000)
    # 'Z' times need no shift; repeated subexpressions are evaluated once per row
    value = F.when(minutes_off == 0, local_ts).otherwise(from_epoch_micros(shifted))
    return df.withColumn(out, value).drop(tmp)


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Etc/UCT", "Zulu"}


def _utc_session() -> bool:
    """Whether the active session reads wall-clock time as UTC (decided when the plan is built)."""
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, whatever the session time zone.

    In a UTC session a cast to TIMESTAMP is exact and cheapest.  Otherwise the
    value is built from the date and the time of day, which are zone-free for
    TIMESTAMP_NTZ, so daylight-saving changes of the session zone do not leak in.
    """
    if _utc_session():
        return F.unix_micros(ts.cast("timestamp"))
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = F.hour(ts).cast("bigint") * F.lit(3_600_000_000) + F.minute(ts).cast("bigint") * F.lit(60_000_000)
    secs = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(86_400_000_000) + clock + secs


def from_epoch_micros(us: Column) -> Column:
    """TIMESTAMP_NTZ for microseconds since 1970-01-01, whatever the session time zone."""
    if _utc_session():
        return F.timestamp_micros(us).cast("timestamp_ntz")
    day_us = F.lit(86_400_000_000)
    days = F.floor(us / day_us).cast("int")
    rest = us - days.cast("bigint") * day_us
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    hour = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minute = F.floor(F.pmod(rest, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    sec = (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, sec)


def epoch_millis(c: Column) -> Column:
    """Epoch milliseconds to UTC wall-clock TIMESTAMP_NTZ (zone independent)."""
    return from_epoch_micros(c.cast("bigint") * F.lit(1000))


def floor_ntz(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` holding ``ts`` (e.g. 3600: the hour)."""
    step = F.lit(seconds * 1_000_000)
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, step))


def is_json_object(c: Column) -> Column:
    """True when the whole text is one JSON object; false for anything else, null included.

    The text is read as the only element of an array, so that text after the object, a missing end
    or single-quoted names make it invalid.  It must also fit in front of another field of an object,
    because the parser stops at the end of the array and would not see what follows an early ``]``.
    """
    strict = {"allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), c, F.lit(',"end":1}')), "end int", strict)["end"]
    one = (F.size(whole) == 1) & F.get(whole, F.lit(0)).isNotNull() & (field == 1)
    return F.coalesce(F.when(c.rlike(r"^\s*\{"), one), F.lit(False))


def ntz_seconds(c: Column) -> Column:
    """Seconds since 1970-01-01 of a TIMESTAMP_NTZ, as a double with microseconds."""
    return epoch_micros(c).cast("double") / F.lit(1e6)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(1e6)


def fence(df: DataFrame) -> DataFrame:
    """Pass ``df`` through a one-row-in, one-row-out generator.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into it; for a wide parse (every field split, trimmed and
    typed) that copies the parse into the filter many times over and the
    generated code outgrows the JVM's method limit.  Above a generator the
    columns are plain attributes, so later filters on them stay cheap.  No
    data moves: the generator runs in the same stage as the projection.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


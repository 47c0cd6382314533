"""Lenient reading of envelope times and the dd-MM-yyyy partition date.

Event times are ``yyyy-MM-dd HH:mm:ss`` text with no zone.  They are read the
lenient way: the text must start with six runs of ASCII digits separated by
``-``, ``-``, one space, ``:``, ``:``; anything after the seconds is ignored;
out-of-range fields roll over by calendar arithmetic counted from 1 January of
the year (month 13 is January of the next year, 30 February is 1 or 2 March,
hour 24 is the next day).  No zone conversion happens.

All arithmetic is on whole days and seconds since the epoch, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventroute.operators.barrier import evaluate_once

# Leading year-month-day hour:minute:second, six runs of ASCII digits.
LENIENT_TIME_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
# The exact, zero-padded form a clean time has.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
LOWEST_SECOND = -719162 * SECONDS_PER_DAY
HIGHEST_SECOND = 2932897 * SECONDS_PER_DAY - 1
# Years the partition date can name (four-digit years).
MIN_YEAR, MAX_YEAR = 1, 9999


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clock_fields(time_text: Column | str) -> Column:
    """ARRAY<BIGINT> of the six leading digit runs; elements NULL when there is no match."""
    prefix = F.regexp_extract(_c(time_text), LENIENT_TIME_PATTERN, 0)
    return F.split(prefix, "[-: ]").try_cast("array<bigint>")


def epoch_seconds_from_fields(fields: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of ``clock_fields`` output, NULL when out of range.

    Months roll into years first (counted from January 1970), then days and
    clock fields roll forward from the first of the normalised month.  The
    wall-clock fields are taken as UTC.
    """
    parts = _c(fields)
    y, mo, d, h, mi, s = (F.get(parts, i) for i in range(6))
    months = F.try_add(F.try_multiply(y - F.lit(1970), F.lit(12)), mo - F.lit(1))
    month_start = F.when(
        months.between((MIN_YEAR - 1970) * 12, (MAX_YEAR - 1970) * 12 + 11),
        F.unix_date(F.add_months(F.lit("1970-01-01").cast("date"), months.cast("int"))),
    )
    clock = F.try_add(
        F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(mi, F.lit(60))), s
    )
    day_number = F.try_add(month_start.cast("bigint"), d - F.lit(1))
    return F.try_add(F.try_multiply(day_number, F.lit(SECONDS_PER_DAY)), clock)


def date_from_epoch_seconds(secs: Column | str) -> Column:
    """DATE holding an epoch second, NULL outside years 1..9999."""
    secs = _c(secs)
    return F.when(
        secs.between(LOWEST_SECOND, HIGHEST_SECOND),
        F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")),
    )


def instant_from_epoch_seconds(secs: Column | str) -> Column:
    """TIMESTAMP of an epoch second, NULL outside years 1..9999."""
    secs = _c(secs)
    return F.when(secs.between(LOWEST_SECOND, HIGHEST_SECOND), F.timestamp_seconds(secs))


def with_lenient_time(
    df: DataFrame, time_col: str, date_out: str | None = "date", instant_out: str | None = None
) -> DataFrame:
    """Add the ``dd-MM-yyyy`` partition date (and optionally the instant) of a time text column.

    The text is matched once per row and the epoch second is evaluated once
    (``evaluate_once``); the date and instant are cheap steps on top of it.
    """
    fields = df.withColumn("_time_fields", clock_fields(time_col))
    out = evaluate_once(
        fields, {"_time_secs": epoch_seconds_from_fields("_time_fields")}, keep=df.columns
    )
    if date_out is not None:
        out = out.withColumn("_time_day", date_from_epoch_seconds("_time_secs"))
        out = out.withColumn(date_out, partition_date_text("_time_day"))
    if instant_out is not None:
        out = out.withColumn(instant_out, instant_from_epoch_seconds("_time_secs"))
    return out.drop("_time_secs", "_time_day")


def partition_date_text(date: Column | str) -> Column:
    """A DATE as ``dd-MM-yyyy`` text, zero padded, four-digit year."""
    d = _c(date)
    return F.concat(
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )


def partition_text_to_date(date_text: Column | str) -> Column:
    """Read a ``dd-MM-yyyy`` partition value back as a DATE, for range comparisons."""
    t = _c(date_text)
    m = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"
    return F.when(
        t.rlike(m),
        F.make_date(
            F.regexp_extract(t, m, 3).cast("int"),
            F.regexp_extract(t, m, 2).cast("int"),
            F.regexp_extract(t, m, 1).cast("int"),
        ),
    )


def is_strict_time(time_text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and time."""
    t = _c(time_text)
    shape_ok = F.coalesce(t.rlike(STRICT_TIME_PATTERN), F.lit(False))
    y = F.substring(t, 1, 4).try_cast("int")
    mo = F.substring(t, 6, 2).try_cast("int")
    d = F.substring(t, 9, 2).try_cast("int")
    h = F.substring(t, 12, 2).try_cast("int")
    mi = F.substring(t, 15, 2).try_cast("int")
    s = F.substring(t, 18, 2).try_cast("int")
    month_ok = y.between(MIN_YEAR, MAX_YEAR) & mo.between(1, 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, mo, F.lit(1))))
    return (
        shape_ok
        & F.when(
            month_ok,
            d.between(F.lit(1), last_day) & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59),
        ).otherwise(F.lit(False))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int")
    )


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / F.lit(3600)) * F.lit(3600))


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_c(ms))

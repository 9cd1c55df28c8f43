"""Parsing of the raw publication-time text carried by every article.

Accepted, after stripping surrounding white space:
``yyyy-MM-dd`` alone (midnight), or followed by ``T`` or one space and ``HH:mm``, ``HH:mm:ss`` or
``HH:mm:ss.fraction``, then optionally ``Z`` or an offset ``+hh:mm`` / ``-hh:mm``. No zone means
UTC, an offset is converted to UTC, and fractions are truncated to the microsecond. Any other form,
or an impossible date or time, parses to null. The result is the UTC wall time as TIMESTAMP_NTZ.

Built from one pattern match, substrings and try_make_timestamp_ntz, so it never raises under ANSI mode and
runs as generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.text import col_of, strip

# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction digits, 8 zone.
TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)


def parse_published_at(c: Column | str) -> Column:
    """Raw publication text -> TIMESTAMP_NTZ in UTC, or null when unusable.

    The pattern is matched once. It fixes where each part stands, so the parts are cut out by place.
    """
    s = strip(col_of(c))

    def part(at: int, n: int) -> Column:
        return F.substring(s, at, n)

    def number(at: int) -> Column:
        return part(at, 2).try_cast("int")

    timed = F.length(s) > 10
    hour, minute = (F.when(timed, number(at)).otherwise(0) for at in (12, 15))
    sec = F.when(part(17, 1) == ":", part(18, 2)).otherwise("00")
    frac = F.when(part(20, 1) == ".", F.rpad(F.regexp_extract(part(21, 6), r"^\d+", 0), 6, "0")).otherwise("0")
    offset = timed & part(-6, 1).isin("+", "-")
    off_h, off_m = number(-5), number(-2)
    sign = F.when(part(-6, 1) == "-", -1).otherwise(1)
    offset_minutes = F.when(offset, sign * (off_h * 60 + off_m)).otherwise(0)
    valid = s.rlike(TIME_PATTERN) & (hour < 24) & (minute < 60) & (sec < "60") & (~offset | ((off_h < 24) & (off_m < 60)))
    seconds = F.concat(sec, F.lit("."), frac).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(part(1, 4).try_cast("int"), number(6), number(9), hour, minute, seconds)
    return F.when(valid, local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0)))


def zone_kind(c: Column | str) -> Column:
    """'utc', 'offset' or 'no_zone' for text that parse_published_at accepts (else null)."""
    s = strip(col_of(c))
    zone = F.regexp_extract(s, TIME_PATTERN, 8)
    return (
        F.when(parse_published_at(c).isNull(), F.lit(None).cast("string"))
        .when(zone == "Z", "utc")
        .when(zone != "", "offset")
        .otherwise("no_zone")
    )


def days_before(ts: Column, days: int | Column) -> Column:
    """ts minus a whole number of 24-hour periods."""
    d = days if isinstance(days, Column) else F.lit(days)
    return ts - F.make_dt_interval(d)

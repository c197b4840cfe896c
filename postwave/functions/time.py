"""Event-time parsing for the four platforms, and bucket flooring.

Each platform states its post time in one fixed form.  A time that has exactly
that form and names a real instant is read as UTC wall clock; anything else is
NULL.  Stated offsets are ignored unless the caller subtracts them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwave.functions.text import PY_WS, py_strip

_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FIELD = f"[^{PY_WS[1:]}+"

# Weekday, month, day, clock, offset and year; later fields do not matter.
_SPACED_TIME = (f"(?s)^{PY_WS}*{_FIELD}{PY_WS}+([A-Z][a-z]{{2}}){PY_WS}+([0-9]{{1,2}}){PY_WS}+({_CLOCK})"
                f"{PY_WS}+({_FIELD}){PY_WS}+([0-9]{{4}})(?:{PY_WS}.*)?\\z")

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _offset_seconds(text: Column) -> Column:
    """``'+hhmm'`` / ``'-hhmm'`` as signed seconds; NULL for anything else."""
    m = r"^([+-])([01][0-9]|2[0-3])([0-5][0-9])\z"
    sign = F.when(F.regexp_extract(text, m, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    secs = (
        F.regexp_extract(text, m, 2).try_cast("int") * 3600
        + F.regexp_extract(text, m, 3).try_cast("int") * 60
    )
    return F.when(text.rlike(m), sign * secs)


def spaced_time(raw: Column) -> Column:
    """``'Sun Mar 01 06:30:00 +0000 2026'`` as a timestamp."""
    tidy = F.regexp_replace(raw, _SPACED_TIME, "$5 $1 $2 $3 +0000")
    return F.when(raw.rlike(_SPACED_TIME), F.try_to_timestamp(tidy, F.lit("yyyy MMM d HH:mm:ss Z")))


def spaced_offset(raw: Column) -> Column:
    """The offset field of such a time as signed seconds."""
    return _offset_seconds(F.regexp_extract(raw, _SPACED_TIME, 4))


def iso_time(raw: Column, suffix: int) -> Column:
    """``'2026-03-01T06:30:00'`` followed by exactly ``suffix`` characters, which are ignored."""
    form = f"(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_CLOCK}.{{{suffix}}}\\z"
    wall_clock = F.concat(F.left(raw, F.lit(19)), F.lit(" +0000"))
    return F.when(raw.rlike(form), F.try_to_timestamp(wall_clock, F.lit("yyyy-MM-dd'T'HH:mm:ss Z")))


def iso_offset(raw: Column) -> Column:
    """An offset at the end of such a time (``'+0700'``) as signed seconds."""
    return _offset_seconds(F.right(raw, F.lit(5)))


def shift_to_utc(ts: Column, offset_seconds: Column) -> Column:
    """Wall clock at a stated offset -> UTC instant."""
    return F.timestamp_seconds(F.unix_seconds(ts) - offset_seconds)


def instagram_number(field: Column, as_text: Column) -> Column:
    """Epoch seconds given as a JSON number (truncated) or an integer string, of any size.

    ``field`` is the variant holding ``created_time`` and ``as_text`` its text.
    Strings follow Python's ``int()``: surrounding white space, a sign, digits and
    single underscores between digits.
    """
    kind = F.schema_of_variant(field)
    digits = F.regexp_extract(as_text, rf"^{PY_WS}*([+-]?[0-9]+(?:_[0-9]+)*){PY_WS}*\z", 1)
    from_text = F.replace(digits, F.lit("_"), F.lit("")).try_cast("bigint")
    from_number = F.try_variant_get(field, "$", "double").try_cast("bigint")
    return F.when(kind == "STRING", from_text).when(kind.rlike(_NUMERIC_VARIANT), from_number)


def in_known_years(seconds: Column) -> Column:
    """Epoch seconds within the years 1 to 9999; NULL outside them."""
    return F.when(seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), seconds)


def floor_to_bucket(ts: Column, width_seconds: int = 300) -> Column:
    """Floor a timestamp to a multiple of ``width_seconds`` counted from midnight UTC.

    For widths that divide a day (300 s, 3600 s) this is the epoch-aligned
    bucket start; buckets are ``[start, start + width)``.
    """
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(F.pmod(s, F.lit(86400)), F.lit(width_seconds)))


def floor_micros(ts: Column, width_seconds: float) -> Column:
    """Epoch-aligned floor of ``ts`` to ``width_seconds`` at microsecond precision."""
    us = F.unix_micros(ts)
    width = int(width_seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant as ``timestamp_ntz``, without going through the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))


def utc_micros(wall_clock: Column) -> Column:
    """Epoch microseconds of a ``timestamp_ntz`` read as UTC, without going through the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), wall_clock)


def utc_text(ts: Column) -> Column:
    """An instant as UTC ``'yyyy-MM-dd HH:mm:ss'`` text, whatever the session time zone.

    ``date_format`` would pass the value through the session zone (and move
    times inside a daylight-saving gap), so the text of the UTC wall clock
    is used directly, less any fraction of a second.
    """
    return F.substring(utc_wall_clock(ts).cast("string"), 1, 19)


def parse_minute_utc(text: Column) -> Column:
    """``'YYYY-MM-DD HH:MM'`` in ASCII digits naming a real minute, as UTC; else NULL."""
    m = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
    parts = [F.regexp_extract(text, m, i).try_cast("int") for i in range(1, 6)]
    y, mo, d, h, mi = parts
    ok = text.rlike(m) & (y >= 1) & (h <= 23) & (mi <= 59)
    return F.when(ok, F.try_make_timestamp(y, mo, d, h, mi, F.lit(0), F.lit("UTC")))

"""Column expressions for dates, times, zones and recording rates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Text dates are matched by regular expression and cast with
``try_cast`` so that an impossible calendar date gives null rather than an error
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field orders of receiver and logger date text, in tie-break order.
DATE_ORDERS = ("dmy", "mdy", "ymd")

# Shape of date text in each field order: day, month (one or two digits) and a
# four-digit year, then optionally a space or 'T' and H:M or H:M:S.  Only fields
# within their range fit, so that few texts of the right shape are not a date.
_DAY, _MONTH, _YEAR = r"(0?[1-9]|[12]\d|3[01])", r"(0?[1-9]|1[0-2])", r"(\d{4})"
_TIME = r"[ T](?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?"
_DATE_SHAPE = {"dmy": f"{_DAY}/{_MONTH}/{_YEAR}", "mdy": f"{_MONTH}/{_DAY}/{_YEAR}", "ymd": f"{_YEAR}-{_MONTH}-{_DAY}"}
# The fields of a shape as year, month, day and time.
_YEAR_FIRST = {"dmy": "$3-$2-$1$4", "mdy": "$3-$1-$2$4", "ymd": "$1-$2-$3$4"}
_WS = " \t\r\n"
# Blanks around a date are part of its pattern: trimming them first takes as long as the match.
_BLANKS = r"[ \t\r\n]*"


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(col, F.lit(_WS))


def blank_to_null(col: Column) -> Column:
    """Trimmed text, with blank and ``NA`` turned into null."""
    t = strip_ws(col)
    return F.when((t == "") | (t == "NA"), F.lit(None).cast("string")).otherwise(t)


def to_double(col: Column) -> Column:
    """Parse trimmed text as a double; ``NA``, blanks and junk give null."""
    return number(blank_to_null(col))


def number(t: Column) -> Column:
    """Text without surrounding blanks as a double; junk gives null."""
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
                  t.cast("double"))


def _whole_text(order: str) -> str:
    """A pattern that takes any text whole; its groups are empty unless the text fits the order's shape."""
    return f"(?s)^(?:{_BLANKS}{_DATE_SHAPE[order]}({_TIME})?{_BLANKS}$|.*)"


def _parse_year_first(col: Column, pattern: Column, fields: Column, date_only_hour: int) -> Column:
    text = F.regexp_replace(col, pattern, fields)  # "--" for text of another shape, which no cast accepts
    if date_only_hour:
        text = F.concat(text, F.when(col.contains(":"), F.lit("")).otherwise(F.lit(f" {date_only_hour:02d}:00:00")))
    return text.try_cast("timestamp")


def parse_ordered_date(col: Column, order: str, date_only_hour: int = 0) -> Column:
    """Parse date text in field order ``ymd``, ``dmy`` or ``mdy``.

    The text may carry `` HH:MM[:SS]`` or ``THH:MM[:SS]``; ``HH:MM`` has zero
    seconds, and a value without a time gets ``date_only_hour``.  The text is
    matched with the order's shape, put into year-first order and cast, which
    takes far less time than building a timestamp from its numeric fields.  An
    impossible date gives null.  The result is a UTC timestamp.
    """
    return _parse_year_first(col, F.lit(_whole_text(order)), F.lit(_YEAR_FIRST[order]), date_only_hour)


def parse_by_order(col: Column, order_col: Column, date_only_hour: int = 0) -> Column:
    """Parse date text with a per-row field order held in ``order_col``.

    The order picks the pattern, not one of three parsers: code that holds them all for
    several columns grows beyond what the JVM compiles and then runs many times slower.
    """
    pattern = fields = F.lit(None).cast("string")
    for order in DATE_ORDERS:
        pattern = F.when(order_col == order, F.lit(_whole_text(order))).otherwise(pattern)
        fields = F.when(order_col == order, F.lit(_YEAR_FIRST[order])).otherwise(fields)
    return _parse_year_first(col, pattern, fields, date_only_hour)


def without_time(col: Column) -> Column:
    """Date text without its time of day.

    It reads as a date in the same field orders as the whole text.  Other text stays as it is.
    """
    return F.when(col.contains(":"), F.regexp_replace(col, f"^{_BLANKS}([0-9/-]+){_TIME}{_BLANKS}$", "$1")).otherwise(col)


def format_rate(seconds: Column) -> Column:
    """Seconds as total hours, minutes and seconds, each at least two digits."""
    s = seconds.cast("long")
    return F.when(
        s.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def rate_to_seconds(text: Column) -> Column:
    """``[d ]h:mm:ss`` recording-rate text as seconds, null when unreadable."""
    t = strip_ws(text)
    pat = r"^(?:(\d+)[ .])?(\d+):(\d{1,2}):(\d{1,2})$"

    def g(i):
        v = F.regexp_extract(t, pat, i)
        return F.when(v != "", v.cast("long"))
    days = F.coalesce(g(1), F.lit(0))
    return F.when(t.rlike(pat), days * 86400 + g(2) * 3600 + g(3) * 60 + g(4))


def wall_to_utc(ts: Column, zone: Column | str) -> Column:
    """Interpret a wall-clock timestamp in ``zone`` and return the UTC instant.

    Zone names or fixed offsets such as ``-03:00`` are accepted.  In a zone
    with daylight saving a repeated autumn hour takes the earlier instant and
    a time in the spring gap moves forward by the gap.
    """
    return F.to_utc_timestamp(ts, zone)


def week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    return F.date_trunc("week", ts)


def shortest_double_text(col: Column) -> Column:
    """A double as the shortest decimal text that reads back to the same value."""
    # Spark's cast already gives the shortest digits that read back to the same
    # double; only the ".0" it appends to whole numbers is dropped.
    text = col.cast("string")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(text, r"\.0$", ""))

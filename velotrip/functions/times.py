"""Departure-time parsing.

Trip files write the departure time as ISO text, but not always the same way:
``2019-05-01 08:12:00``, ``2019-05-01T08:12:00``, a fraction of a second, or an
offset such as ``+03:00`` appended.  Days and months follow the wall clock of
the text, so the offset is dropped rather than applied, and the result is a
``timestamp_ntz`` that never depends on the session time zone.

Missing values come as null or as one of the tokens a CSV reader treats as
"not available"; any other text that is not ISO, or that names an impossible
date or time (``2019-02-30``, ``25:00:00``), is *invalid*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that CSV readers treat as "not available" (the default NA strings of
# pandas' read_csv), compared exactly.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# yyyy-MM-dd, then optionally a space or T and HH:mm:ss with an optional
# fraction, then an optional offset (Z, +hh, +hhmm or +hh:mm).
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def is_missing(text: Column) -> Column:
    """True where the text is null or a not-available token."""
    return text.isNull() | text.isin(NA_TOKENS)


def parse_wall_clock(text: Column) -> Column:
    """Lenient parse: the wall-clock ``timestamp_ntz`` of ISO text, else null.

    One pattern test admits only the ISO layouts above; the cast to
    ``timestamp_ntz`` then reads date, time and fraction, drops any offset
    without applying it, and gives null for an impossible calendar date or
    time (``2019-02-30``, ``25:00:00``) instead of rolling it over.  A bare
    date means midnight.
    """
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp_ntz"))


def parse_status(text: Column, parsed: Column) -> Column:
    """'missing', 'invalid' or 'ok' for a departure text and its parsed value."""
    return (
        F.when(is_missing(text), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp or date (null stays null)."""
    return F.substring(ts.cast("date").cast("string"), 1, 7)


def with_departure(trips, text_col: str = "departure"):
    """Add ``departure_ts``, ``day`` and ``month_key`` parsed from the departure text."""
    ts = parse_wall_clock(F.col(text_col))
    return (
        trips.withColumn("departure_ts", ts)
        .withColumn("day", F.col("departure_ts").cast("date"))
        .withColumn("month_key", month_key(F.col("departure_ts")))
    )


def timed_trips(trips, text_col: str = "departure"):
    """Trips with a readable departure time, with ``departure_ts``, ``day`` and ``month_key``."""
    return with_departure(trips, text_col).where(F.col("departure_ts").isNotNull())


def hour_of(ts: Column) -> Column:
    """Wall-clock hour 0-23 of a ``timestamp_ntz``."""
    return F.hour(ts).cast("int")


def iso_weekday(ts: Column) -> Column:
    """ISO weekday of a timestamp's date: 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def days_in_month(month: Column) -> Column:
    """Number of calendar days of a ``yyyy-MM`` month."""
    first = F.to_date(F.concat(month, F.lit("-01")))
    return F.dayofmonth(F.last_day(first))


def wall_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``, with no zone involved."""
    return (
        F.unix_date(ts.cast("date")).cast("long") * 86400
        + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    )


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``."""
    fraction = F.pmod(F.unix_micros(ts.cast("timestamp")), F.lit(1_000_000))
    return wall_seconds(ts) * 1_000_000 + fraction


def from_wall_seconds(seconds: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` ``seconds`` after 1970-01-01 00:00."""
    days = F.floor(seconds / 86400)
    day = F.date_from_unix_date(days.cast("int"))
    rest = seconds - days * 86400
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / 3600), F.floor(F.pmod(rest, F.lit(3600)) / 60), F.pmod(rest, F.lit(60)),
    )


def from_wall_micros(micros: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` ``micros`` microseconds after 1970-01-01 00:00."""
    seconds = micros.cast("decimal(18,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))

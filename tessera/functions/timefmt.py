"""Zone-free handling of naive wall-clock times.

Derived values (ISO text, epochs, minute of day) come from TIMESTAMP_NTZ fields by arithmetic,
so they do not depend on the session time zone (no daylight-saving jumps, no local-zone epochs).

The helpers compose Spark SQL expression text (``*_sql``) over column names or other
expressions; the Column-returning wrappers hand the whole text to the JVM in one call, which
keeps the driver's planning cost low for the wide projections of the log jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "d/Mon/yyyy H:M:S": a one- or two-digit day, a three-letter month, a four-digit year and a
# one- or two-digit hour, minute and second. \z anchors at the very end (a bare $ would also
# accept a final line terminator).
DATE_TIME_PATTERN = r"\A\d{1,2}/[A-Za-z]{3}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}\z"

SECONDS_PER_DAY = 86400


def log_time_text_sql(date: str, time: str) -> str:
    """The ``d/Mon/yyyy H:M:S`` text of a date and a time field."""
    return f"concat({date}, ' ', {time})"


# Pattern of the date-time text for Spark's strict formatter: one- or two-digit fields, an
# English month abbreviation (matched case-insensitively), a four-digit year.
LOG_TIME_FORMAT = "d/MMM/yyyy H:m:s"


def log_timestamp_sql(text: str) -> str:
    """TIMESTAMP_NTZ from ``d/Mon/yyyy H:M:S`` text, NULL when not a real time.

    The text must match ``DATE_TIME_PATTERN`` exactly (no surrounding spaces, no three-digit
    fields); Spark's strict formatter then rejects impossible dates such as 31/Sep or 29/Feb of
    a common year, hours above 23 and minutes or seconds above 59. The formatter yields a
    session-zone timestamp; the session zone is pinned to UTC (see ``tessera.session``), where
    every wall-clock time exists, so the cast to TIMESTAMP_NTZ returns the written wall clock.
    """
    parsed = f"try_to_timestamp({text}, '{LOG_TIME_FORMAT}')"
    return f"CASE WHEN {text} rlike r'{DATE_TIME_PATTERN}' THEN CAST({parsed} AS TIMESTAMP_NTZ) END"


def shift_sql(ts: str, hours: int = 4) -> str:
    """Move a time back by ``hours`` so that the small night hours belong to the previous day."""
    return f"{ts} - make_dt_interval(0, {int(hours)}, 0, 0)"


def iso_sql(ts: str) -> str:
    """ISO 8601 text with a ``T`` and no zone, e.g. ``2014-09-01T03:04:05``."""
    return (
        f"format_string('%04d-%02d-%02dT%02d:%02d:%02d', year({ts}), month({ts}), "
        f"day({ts}), hour({ts}), minute({ts}), second({ts}))"
    )


def day_epoch_sql(ts: str) -> str:
    """Seconds from 1970-01-01 00:00:00 to the midnight that starts the time's date."""
    return f"CAST(unix_date(CAST({ts} AS DATE)) AS BIGINT) * {SECONDS_PER_DAY}"


def to_epoch_sql(ts: str) -> str:
    """Whole seconds from 1970-01-01 00:00:00 to a naive time, with no zone applied."""
    return f"{day_epoch_sql(ts)} + CAST(hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}) AS BIGINT)"


def from_epoch_sql(seconds: str) -> str:
    """The naive time ``seconds`` after 1970-01-01 00:00:00 (inverse of :func:`to_epoch_sql`)."""
    return f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def minute_of_day_sql(ts: str, legacy: bool = False) -> str:
    """Minutes since midnight, ``60*hour + minute``; ``legacy=True`` gives ``60*hour - minute``,
    the value older outputs carry in that field."""
    op = "-" if legacy else "+"
    return f"CAST(hour({ts}) AS BIGINT) * 60 {op} CAST(minute({ts}) AS BIGINT)"


def viewing_day_sql(shifted_ts: str) -> str:
    """The viewing day of an already shifted time: its calendar date."""
    return f"CAST({shifted_ts} AS DATE)"


# Column wrappers over column names (or SQL expressions).


def log_timestamp(date: str, time: str) -> Column:
    """Parse ``d/Mon/yyyy`` and ``H:M:S`` text expressions into a TIMESTAMP_NTZ or NULL."""
    return F.expr(log_timestamp_sql(log_time_text_sql(date, time)))


def shift_time(ts: str, hours: int = 4) -> Column:
    return F.expr(shift_sql(ts, hours))


def iso(ts: str) -> Column:
    return F.expr(iso_sql(ts))


def day_epoch(ts: str) -> Column:
    return F.expr(day_epoch_sql(ts))


def to_epoch(ts: str) -> Column:
    return F.expr(to_epoch_sql(ts))


def from_epoch(seconds: str) -> Column:
    return F.expr(from_epoch_sql(seconds))


def minute_of_day(ts: str, legacy: bool = False) -> Column:
    return F.expr(minute_of_day_sql(ts, legacy))


def viewing_day(shifted_ts: str) -> Column:
    return F.expr(viewing_day_sql(shifted_ts))

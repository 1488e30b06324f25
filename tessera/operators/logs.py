"""Validating and parsing raw viewing-log lines.

A raw line is ``user|d/Mon/yyyy|H:M:S|HH|type|content_id``. After one trailing carriage return
is dropped it is valid when it has at least six ``|`` fields and fields 2 and 3 form a real date
and time. Fields are not trimmed and fields beyond the sixth are ignored. Copies of a delivered
line (same ``src_file, line_no``) count once.

Parsed times are shifted back four hours, so a viewing day runs 04:00 to 04:00 wall clock, and
every derived value (ISO text, epochs, minute of day) uses the shifted time.

Plan shape: lines are validated and split where they are read (in the scan tasks); invalid
lines never reach the shuffle and only the parsed fields cross it; copies parse to equal rows
and are removed by one hash aggregation; derived time columns are computed after the shuffle
from one timestamp. Each intermediate is its own projection so it is computed once per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tessera.functions import timefmt

LINE_KEY = ["src_file", "line_no"]

# Columns of a parsed event, in order.
EVENT_COLUMNS = [
    "src_file", "line_no", "user_id", "ts", "shifted_ts", "shifted_iso", "epoch_s",
    "day_epoch_s", "minute_of_day", "minute_legacy", "content_type", "content_id",
]

# The seven positional fields of the comma-separated event layout.
FIELD_COLUMNS = [
    "user_id", "shifted_iso", "epoch_s", "day_epoch_s", "minute_legacy", "content_type",
    "content_id",
]

FIELD_SCHEMA = (
    "user_id string, shifted_iso string, epoch_s bigint, day_epoch_s bigint, "
    "minute_legacy bigint, content_type string, content_id string"
)

SHIFT_HOURS = 4
MIN_FIELDS = 6

REASON_BLANK = "blank"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIMESTAMP = "bad_timestamp"

# The sixth field loses a final carriage return when it is the last field; with more fields
# the carriage return ends an ignored field.
_CONTENT_ID_SQL = (
    f"CASE WHEN size(_fields) = {MIN_FIELDS} "
    f"THEN regexp_replace(get(_fields, {MIN_FIELDS - 1}), r'\\r\\z', '') "
    f"ELSE get(_fields, {MIN_FIELDS - 1}) END"
)


def distinct_lines(raw: DataFrame, columns: Sequence[str] = ("line",)) -> DataFrame:
    """One row per delivered line ``(src_file, line_no)``.

    Copies of a delivered line are equal in every column, so deduplicating whole rows keeps
    exactly one row per key. Grouping on all selected columns plans as a hash aggregation with
    no aggregate buffer, partial on the map side (copies within one input split never reach
    the shuffle); a ``first()`` per key would force a sort-based aggregation instead.
    """
    return raw.select(*LINE_KEY, *columns).distinct()


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (the ``|``-split line), ``_ts`` (parsed time or NULL) and ``_reason``
    (NULL for a valid line, else why it is rejected).

    The trailing carriage return is handled without rewriting the line: it cannot change the
    field count, it makes a line blank only when it is the whole line, and among the used
    fields it can only end the sixth (when there are exactly six), where it is removed.
    """
    text = timefmt.log_time_text_sql("get(_fields, 1)", "get(_fields, 2)")
    df = lines.selectExpr("*", r"split(line, r'\|', -1) AS _fields")
    df = df.selectExpr("*", "size(_fields) AS _n", f"{text} AS _text")
    ts = timefmt.log_timestamp_sql("_text")
    df = df.selectExpr("*", f"CASE WHEN _n >= {MIN_FIELDS} THEN {ts} END AS _ts").drop("_text")
    reason = (
        f"CASE WHEN line = '' OR line = '\\r' THEN '{REASON_BLANK}' "
        f"WHEN _n < {MIN_FIELDS} THEN '{REASON_TOO_FEW_FIELDS}' "
        f"WHEN _ts IS NULL THEN '{REASON_BAD_TIMESTAMP}' END"
    )
    return df.selectExpr("*", f"{reason} AS _reason").drop("_n")


def keep_where(df: DataFrame, condition: str) -> DataFrame:
    """Rows of ``df`` where the SQL ``condition`` holds, evaluated after ``df``'s projection.

    A plain ``where`` on a parsed column is pushed below the projection that computes it and
    inlines the whole parse into the predicate, where it is evaluated again without common
    subexpression elimination (several times slower here). Emitting each row through a
    generator keeps the parse in one projection, run once per line, and the predicate cheap.
    """
    return df.selectExpr(f"inline(CASE WHEN {condition} THEN array(struct(*)) END)")


def _parsed_fields(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *LINE_KEY,
        "get(_fields, 0) AS user_id",
        "_ts",
        "get(_fields, 4) AS content_type",
        f"{_CONTENT_ID_SQL} AS content_id",
        *keep,
    )


def derive_times(parsed: DataFrame, shift_hours: int = SHIFT_HOURS, keep: Sequence[str] = ()) -> DataFrame:
    """From ``src_file, line_no, user_id, _ts, content_type, content_id`` to the event layout."""
    df = parsed.selectExpr("*", f"{timefmt.shift_sql('_ts', shift_hours)} AS _shifted")
    return df.selectExpr(
        *LINE_KEY,
        "user_id",
        "_ts AS ts",
        "_shifted AS shifted_ts",
        f"{timefmt.iso_sql('_shifted')} AS shifted_iso",
        f"{timefmt.to_epoch_sql('_shifted')} AS epoch_s",
        f"{timefmt.day_epoch_sql('_shifted')} AS day_epoch_s",
        f"{timefmt.minute_of_day_sql('_shifted')} AS minute_of_day",
        f"{timefmt.minute_of_day_sql('_shifted', legacy=True)} AS minute_legacy",
        "content_type",
        "content_id",
        *keep,
    )


def events_from_fields(df: DataFrame, shift_hours: int = SHIFT_HOURS, keep: Sequence[str] = ()) -> DataFrame:
    """Project validated lines (``_fields``, ``_ts``) into the parsed event layout."""
    return derive_times(_parsed_fields(df, keep), shift_hours, keep)


def parse_logs(
    raw: DataFrame,
    shift_hours: int = SHIFT_HOURS,
    on_error: str = "drop",
    keep: Sequence[str] = (),
    copies: bool = False,
) -> DataFrame:
    """Parse raw log lines into one event per valid distinct delivered line.

    ``raw`` has ``src_file, line_no, line`` (and any columns named in ``keep``, such as
    ``received_at``, which are carried through). With ``on_error="fail"`` an invalid line makes
    the job fail; with ``"drop"`` invalid lines are left out (see :func:`rejected_lines`). With ``copies``
    every copy of a line gives an event and nothing is shuffled, for uses to which copies make no difference.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    valid = parsed_lines(raw, on_error, keep)
    return derive_times(valid if copies else valid.distinct(), shift_hours, keep)


def parsed_lines(raw: DataFrame, on_error: str = "drop", keep: Sequence[str] = ()) -> DataFrame:
    """The fields of valid lines, copies included, as :func:`derive_times` takes them."""
    checked = with_fields(raw.select(*LINE_KEY, "line", *keep))
    if on_error == "fail":
        checked = checked.selectExpr(
            "* EXCEPT (_reason)",
            "CASE WHEN _reason IS NOT NULL THEN "
            "raise_error(concat('invalid log line: ', _reason)) END AS _reason",
        )
    return _parsed_fields(keep_where(checked, "_reason IS NULL"), keep)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Distinct delivered lines that fail validation, as stored, with the reason.

    Validation runs in the scan tasks; only rejected lines are deduplicated.
    """
    checked = with_fields(raw.select(*LINE_KEY, "line"))
    rejected = keep_where(checked, "_reason IS NOT NULL").selectExpr(
        "src_file", "line_no", "line", "_reason AS reason"
    )
    return rejected.distinct()


def fields_layout(events: DataFrame) -> DataFrame:
    """The seven positional fields stored as comma-separated text."""
    return events.select(*FIELD_COLUMNS)


def restore_from_fields(fields: DataFrame) -> DataFrame:
    """Rebuild ``shifted_ts`` and ``minute_of_day`` from the seven stored fields."""
    df = fields.selectExpr("*", f"{timefmt.from_epoch_sql('epoch_s')} AS shifted_ts")
    return df.selectExpr("*", f"{timefmt.minute_of_day_sql('shifted_ts')} AS minute_of_day")


def filter_day(events: DataFrame, day, shift_hours: int = SHIFT_HOURS, column: str = "ts") -> DataFrame:
    """Events of one viewing day, ``day <= shifted time < day + 1``.

    The bounds are moved onto the stored, unshifted ``ts`` (``day + shift`` to ``day + 1 +
    shift``), so on a stored table the predicate reaches the Parquet scan as a pushed filter;
    a bound on ``ts - shift`` or on derived text would not.
    """
    start = f"CAST(DATE'{day.isoformat()}' AS TIMESTAMP_NTZ) + make_dt_interval(0, {int(shift_hours)}, 0, 0)"
    return events.where(f"{column} >= {start} AND {column} < {start} + INTERVAL 1 DAY")

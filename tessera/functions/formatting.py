"""Fixed-layout report text, built with ``format_string`` so long values are never cut."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_right(text: Column, width: int) -> Column:
    """Left-align ``text`` in ``width`` code points; longer text is kept whole (``rpad`` would
    cut it, and ``%-15s`` counts UTF-16 units rather than code points)."""
    return F.concat(text, F.repeat(F.lit(" "), F.greatest(F.lit(width) - F.length(text), F.lit(0))))


def pad_left(value: Column, width: int) -> Column:
    """Right-align a value in ``width`` columns; longer values are kept whole."""
    return F.format_string(f"%{width}s", value.cast("string"))


def bracketed_count(word: Column, n: Column) -> Column:
    """``[word] : n``."""
    return F.format_string("[%s] : %d", word, n)


def aligned_count(word: Column, n: Column) -> Column:
    """``word`` left-aligned in 15 code points, `` : ``, then ``n``."""
    return F.concat(pad_right(word, 15), F.lit(" : "), n.cast("string"))


def count_first(n: Column, key: Column) -> Column:
    """``n`` right-aligned in 8 columns, `` : ``, then the key as it is."""
    return F.format_string("%8d : %s", n, key)


def duration_label(minutes: Column) -> Column:
    """Whole seconds of ``minutes`` (truncated) as ``H:MM:SS``, prefixed by ``D day(s), ``.

    0.5 gives ``0:00:30``, 1440 gives ``1 day, 0:00:00`` and 12960 ``9 days, 0:00:00``.
    """
    total = F.floor(minutes * 60).cast("long")
    days = F.floor(total / 86400).cast("long")
    rest = total - days * 86400
    clock = F.format_string(
        "%d:%02d:%02d",
        F.floor(rest / 3600).cast("long"),
        F.floor((rest % 3600) / 60).cast("long"),
        (rest % 60).cast("long"),
    )
    prefix = (
        F.when(days == 1, F.lit("1 day, "))
        .when(days != 0, F.format_string("%d days, ", days))
        .otherwise(F.lit(""))
    )
    return F.concat(prefix, clock)


def histogram_line(lo_label: Column, hi_label: Column, n: Column) -> Column:
    """``[lo, hi) : n`` with both labels left-aligned in 20 columns and n right-aligned in 10."""
    return F.format_string("[%-20s, %-20s) : %10d", lo_label, hi_label, n)


def first_seen_line(user: Column, first_iso: Column, n: Column) -> Column:
    """User left-aligned in 15 columns, the first time, then the count right-aligned in 5."""
    return F.concat(pad_right(user, 15), F.format_string(" %s %5d", first_iso, n))


def audit_line(stratum: Column, kept: Column, ratio: Column) -> Column:
    """``length  kept  ratio`` as ``%2d  %6d  %.4f``."""
    return F.format_string("%2d  %6d  %.4f", stratum, kept, ratio)


def name_value_line(name: str, value: Column) -> Column:
    """`` * name: value``."""
    return F.format_string(" * %s: %s", F.lit(name), value.cast("string"))


def report_line(layout: str, *cols: Column) -> Column:
    """Any fixed layout (``format_string`` pattern) over result columns, for text reports."""
    return F.format_string(layout, *cols)

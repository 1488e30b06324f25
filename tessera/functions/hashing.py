"""Seeded, partition-independent uniform draws for reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw_sql(seed: int, ids: Sequence[str]) -> str:
    """SQL for a draw in [0, 1) that depends only on ``seed`` and the row's id columns.

    The first 32 bits of ``md5('seed:id1:id2...')`` divided by 2^32. The decision to keep a row
    is therefore the same on every rerun, under any partitioning and in any engine with md5, and
    copies of a row (same ids) are always kept or dropped together.
    """
    parts = ", ".join([f"'{int(seed)}'"] + [f"CAST({c} AS STRING)" for c in ids])
    return f"CAST(conv(substring(md5(concat_ws(':', {parts})), 1, 8), 16, 10) AS BIGINT) / {TWO_POW_32}"


def uniform_draw(seed: int, ids: Sequence[str]) -> Column:
    """Column form of :func:`uniform_draw_sql` over id column names."""
    return F.expr(uniform_draw_sql(seed, ids))

"""Viewing events that can be shared: viewers have pseudonyms instead of addresses."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.logs import events
from tessera.session import work_path
from tessera.sources import records

_BLOCK = 64
MIN_SECRET_BYTES = 16


def with_pseudonym(rows: DataFrame, column: str, secret: bytes, name: str) -> DataFrame:
    """``rows`` with ``name``, the HMAC-SHA-256 of ``column`` under ``secret`` in lower-case hex.

    Equal values share a pseudonym, which depends on the value and the secret alone. Addresses are few
    enough to try them all, so a plain hash would not hide them; without the secret no trial tells.
    The keys come from a table of one row, as a literal would show up in plans and event logs.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret must have at least {MIN_SECRET_BYTES} bytes")
    padded = (sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (bytearray(b ^ pad for b in padded) for pad in (0x36, 0x5C))
    keys = rows.sparkSession.createDataFrame([(inner, outer)], "_inner binary, _outer binary")
    message = f"concat(_inner, encode(`{column}`, 'UTF-8'))"
    return rows.crossJoin(F.broadcast(keys)).withColumn(
        name, F.expr(f"sha2(concat(_outer, unhex(sha2({message}, 256))), 256)")).drop("_inner", "_outer")


def release_events(spark: SparkSession, ev: DataFrame, secret: str, out: str) -> DataFrame:
    """Write parsed events as typed records with ``viewer`` instead of the address, and read them back."""
    hidden = with_pseudonym(ev, "user_id", secret.encode(), "viewer")
    records.write_records(hidden.select("viewer", "shifted_iso", "content_type", "content_id"), out, mode="overwrite")
    return records.read_records(spark, out)


def anonymous_log_release(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """All viewing events, made fit to share."""
    return release_events(spark, events(spark, folder), secret, work_path(spark, "release"))

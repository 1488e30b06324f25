"""Which of the keys that documents hold occur more than once in the whole corpus.

Keys are 64-bit hashes of word runs, many per document. Each task packs the keys of several
thousand documents into blocks and sorts them: a key that repeats within the block is settled
there, and the block sends it on only once. A common key therefore reaches its bucket once per
block, however many documents hold it. Buckets are as many as the corpus needs to keep each of
them small. What returns is one row per document and bucket, never pairs of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, slices

BLOCK_KEYS = 1 << 21
BUCKET_BYTES = 32 << 20

_PACKED = "bucket int, keys binary, holder binary, at binary, holders binary, repeated boolean"
_FOUND = "row_key long, at binary"


class Keys(NamedTuple):
    """The keys of a slice of documents: how many each has, then all keys and their places."""

    counts: np.ndarray
    keys: np.ndarray
    at: np.ndarray


def bucket_count(texts: DataFrame, column: str) -> int:
    """Buckets that keep the keys of about ``BUCKET_BYTES`` of text together."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(24, int(total // BUCKET_BYTES))


def recurring(
    texts: DataFrame, column: str, keys_of: Callable[[pa.RecordBatch], Keys], buckets: int
) -> DataFrame:
    """Rows ``(row_key, at)``: places, as packed 32-bit integers, of keys found more than once.

    ``texts`` has ``row_key``, the text column and whatever ``keys_of`` reads. A document can
    have several rows in the result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, Keys]] = []
        total = 0
        for part in slices(batches, column):
            found = keys_of(part)
            held.append((part.column("row_key").to_numpy(zero_copy_only=False), found))
            total += len(found.keys)
            if total >= BLOCK_KEYS:
                yield _block(held, buckets)
                held, total = [], 0
        if total:
            yield _block(held, buckets)

    packed = texts.mapInArrow(pack, _PACKED)
    return packed.groupBy("bucket").applyInArrow(_settle, _FOUND)


def _repeats(ordered: np.ndarray) -> np.ndarray:
    same = ordered[1:] == ordered[:-1]
    return np.append(same, False) | np.insert(same, 0, False)


def _block(held: list[tuple[np.ndarray, Keys]], buckets: int) -> pa.RecordBatch:
    rows = np.concatenate([r for r, _ in held])
    holder = np.repeat(np.arange(len(rows)), np.concatenate([k.counts for _, k in held]))
    keys = mix(np.concatenate([k.keys for _, k in held]), 77)
    at = np.concatenate([k.at for _, k in held]).astype(np.int32)
    order = np.argsort(keys)
    keys, holder, at = keys[order], holder[order], at[order]
    again = _repeats(keys)
    out = []

    def add(bucket: int, k: np.ndarray, h: np.ndarray, a: np.ndarray, repeated: bool) -> None:
        used, local = np.unique(h, return_inverse=True)
        out.append((bucket, k.tobytes(), local.astype(np.uint32).tobytes(), a.tobytes(),
                    rows[used].astype(np.int64).tobytes(), repeated))

    # Settled here: only the places go on, to any bucket, and one entry without a place.
    if again.any():
        add(int(keys[0] % np.uint64(buckets)), keys[:0], holder[again], at[again], True)
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    at = np.where(again, -1, at)[first].astype(np.int32)
    keys, holder = keys[first], holder[first]
    edges = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
    for bucket, (i, j) in enumerate(zip([0, *edges], [*edges, len(keys)])):
        if i < j:
            add(bucket, keys[i:j], holder[i:j], at[i:j], False)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4, pa.bool_()))],
        ["bucket", "keys", "holder", "at", "holders", "repeated"],
    )


def _settle(table: pa.Table) -> pa.Table:
    """Compare the blocks of one bucket and give back the places of keys in two or more."""
    keys, rows, places, sure_rows, sure_places = [], [], [], [], []
    for r in table.select(["keys", "holder", "at", "holders", "repeated"]).to_batches():
        for k, h, a, names, repeated in zip(*(c.to_pylist() for c in r.columns)):
            who = np.frombuffer(names, np.int64)[np.frombuffer(h, np.uint32)]
            if repeated:
                sure_rows.append(who)
                sure_places.append(np.frombuffer(a, np.int32))
            else:
                keys.append(np.frombuffer(k, np.uint64))
                rows.append(who)
                places.append(np.frombuffer(a, np.int32))
    if keys:
        every = np.concatenate(keys)
        order = np.argsort(every)
        hit = order[_repeats(every[order])]
        who, at = np.concatenate(rows)[hit], np.concatenate(places)[hit]
        sure_rows.append(who[at >= 0])
        sure_places.append(at[at >= 0])
    who, at = np.concatenate(sure_rows), np.concatenate(sure_places)
    order = np.argsort(who, kind="stable")
    who, at = who[order], at[order]
    starts = np.flatnonzero(np.append(True, who[1:] != who[:-1])) if len(who) else np.empty(0, np.int64)
    ends = np.append(starts, len(who)).astype(np.int64) * 4
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(at.tobytes())]
    )
    return pa.table({"row_key": pa.array(who[starts], pa.int64()), "at": packed.cast(pa.binary())})

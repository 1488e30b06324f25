"""Phrases whose words stand together more often than chance, mined from a parse of the corpus.

Prefix-free parsing: each text is cut into chunks where the text itself says so, at words whose hash
meets a condition. Texts that share a passage therefore share its chunks, and the corpus becomes a
dictionary of distinct chunks with their frequencies. Word runs are counted in the dictionary
only, each chunk weighted by its frequency. A chunk also carries the words that follow it, so
that runs across its end are whole, but a run belongs to the chunk in which it starts.

Only frequent phrases matter, and every part of a frequent phrase is frequent. So words are counted
first, then pairs of frequent words, then triples of frequent pairs, all by hash alone. What may be
frequent is marked in bitmaps of fixed size, and only runs whose parts are marked are then counted as text.
Where hashes clash, a rare run is counted for nothing; no result changes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import Stored, read, saved
from tessera.llm.words import mix, run_hashes, slices, word_hashes

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: A chunk ends before one word in so many.
CHUNK_WORDS = 96
#: Bits of a run's hash, and of the bitmap (8 MB) in which its last bits are marked.
HASH_BITS = 40
MARK_BITS = 26
#: Runs of up to so many words are counted by hash before they are counted as text.
HASHED = 3
#: Distinct phrases that a task holds before it hands on their counts.
HELD = 1_000_000
#: Shares in which the phrases of a language are ranked before the best of all shares are.
SHARES = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    flat = texts.cast(pa.large_string())
    offsets = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1, flat.offset * 8)
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _words_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts start and stop; breaks are white space by now."""
    inside = (data != 32) & (data != 9) & (data != 10)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.append(inside[1:], False) if len(data) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def _strings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The parts of ``data`` from each start to its stop, as texts."""
    sizes = stops - starts
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[place]))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks ``(lang, own, chunk)`` of texts ``(lang, text)``; ``own`` is the number of its own words.

    In a chunk one space stands between words of a piece, and a line feed between pieces.
    """
    for batch in batches:
        for part in slices(iter([batch]), "text"):
            data, offsets = _bytes_of(pc.fill_null(part.column("text"), ""))
            data = np.where(_BREAKS[data], np.uint8(10), _LOWER[data])
            starts, stops = _words_in(data, offsets)
            if not len(starts):
                continue
            # Words, each followed by the mark of what parts it from the next one.
            breaks = np.concatenate([[0], np.cumsum(data == 10)])
            new_piece = np.append(breaks[starts[1:]] > breaks[stops[:-1]], True)
            sizes = stops - starts + 1
            ends = np.cumsum(sizes)
            place = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
            text = np.append(data, np.uint8(32))[place]
            text[ends - 1] = np.where(new_piece, 10, 32)

            hashes, _ = word_hashes(pa.LargeStringArray.from_buffers(
                1, pa.py_buffer(np.array([0, len(text)])), pa.py_buffer(text)))
            doc = np.searchsorted(offsets, starts, "right") - 1
            first = hashes % np.uint64(CHUNK_WORDS) == 0
            first[0] = True
            first[1:] |= doc[1:] != doc[:-1]
            heads = np.flatnonzero(first)
            tails = np.append(heads[1:], len(starts))
            last_of_doc = np.searchsorted(doc, doc[heads], "right")
            reach = np.minimum(tails + LONGEST - 1, last_of_doc)
            yield pa.record_batch({
                "lang": part.column("lang").take(pa.array(doc[heads])).cast(pa.string()),
                "own": pa.array((tails - heads).astype(np.int32)),
                "chunk": _strings(text, ends[heads] - sizes[heads], ends[reach - 1] - 1).cast(pa.string()),
            })


def _parsed(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The bytes of chunks, where each word starts and stops, its chunk, its piece, and whether the
    chunk owns it."""
    data, offsets = _bytes_of(part.column("chunk"))
    starts, stops = _words_in(data, offsets)
    chunk = np.searchsorted(offsets, starts, "right") - 1
    own = np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1])[chunk] < part.column("own").to_numpy()[chunk]
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    return data, starts, stops, chunk, breaks[starts] + chunk, own


def _runs(part: pa.RecordBatch, chunk: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive words, another one in each language."""
    langs = part.column("lang").dictionary_encode()
    salts = np.array([zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64)
    runs = run_hashes(word_hashes(part.column("chunk"))[0], length)
    return mix(runs + salts[langs.indices.to_numpy()][chunk[:len(runs)]])


def _marked(marks: bytes, hashes: np.ndarray) -> np.ndarray:
    spots = hashes & np.uint64(2 ** MARK_BITS - 1)
    return (np.frombuffer(marks, np.uint8)[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _hash_counter(length: int, usual: bytes | None):
    """Function that counts runs of ``length`` words by hash, if the runs one word shorter are ``usual``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "chunk"):
            *_, chunk, piece, own = _parsed(part)
            n = len(chunk) - length + 1
            if n < 1:
                continue
            keep = own[:n] & (piece[length - 1:] == piece[:n])
            if usual is not None:
                shorter = _marked(usual, _runs(part, chunk, length - 1))
                keep &= shorter[1:] & shorter[:-1]
            runs, place = np.unique(_runs(part, chunk, length)[keep] & np.uint64(2 ** HASH_BITS - 1), return_inverse=True)
            weights = part.column("n").to_numpy()[chunk[:len(keep)][keep]]
            yield pa.record_batch({
                "run": pa.array(runs.astype(np.int64)),
                "n": pa.array(np.bincount(place, weights, len(runs)).astype(np.int64))})

    return count


def _summed(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Counts ``(lang, phrase, n)`` of many tables, added up while they are not too many to hold."""
    held, size, least = [], 0, HELD
    for table in tables:
        held.append(table)
        size += len(table)
        if size > least:
            total = pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
            held, size = [total.rename_columns(["lang", "phrase", "n"])], len(total)
            if size > HELD:
                yield from held.pop().to_batches(max_chunksize=100_000)
                size = 0
            least = HELD + size
    if held:
        total = pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        yield from total.rename_columns(["lang", "phrase", "n"]).to_batches(max_chunksize=100_000)


def _phrase_counter(usual: list[bytes]):
    """Function that counts phrases as text in chunks ``(lang, own, chunk, n)``.

    ``usual`` has a bitmap of the runs that may be frequent for each length up to ``HASHED``.
    """
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for part in slices(batches, "chunk"):
            data, starts, stops, chunk, piece, own = _parsed(part)
            marked = [_marked(marks, _runs(part, chunk, size)) for size, marks in enumerate(usual, 1)]
            for length in range(1, min(LONGEST, len(chunk)) + 1):
                n = len(chunk) - length + 1
                keep = own[:n] & (piece[:n] == piece[length - 1:])
                known = min(length, HASHED)
                for shift in range(length - known + 1):
                    keep &= marked[known - 1][shift:shift + n]
                spots = np.flatnonzero(keep)
                yield pa.table({
                    "lang": part.column("lang").take(pa.array(chunk[spots])),
                    "phrase": _strings(data, starts[spots], stops[spots + length - 1]),
                    "n": part.column("n").take(pa.array(chunk[spots])),
                }).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).rename_columns(
                    ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _summed(tables(batches)):
            yield pa.record_batch({**{c: batch.column(c) for c in ("lang", "n")}, "phrase": batch.column("phrase").cast(pa.string())}
                                  ).select(["lang", "phrase", "n"])

    return count


def _usual(chunks: DataFrame, min_count: int, length: int, shorter: bytes | None) -> bytes:
    """Bitmap of ``2 ** MARK_BITS`` bits that marks runs of ``length`` words found ``min_count`` times or more."""
    counts = chunks.mapInArrow(_hash_counter(length, shorter), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    marked = counts.where(F.col("n") >= min_count).selectExpr(f"run & {2 ** MARK_BITS - 1} AS spot").groupBy(
        F.expr("spot >> 15 AS block")).agg(F.expr("bitmap_construct_agg(spot & 32767)").alias("bits"))
    bitmap = bytearray(2 ** (MARK_BITS - 3))
    for row in marked.toLocalIterator():
        bitmap[row.block * 4096:(row.block + 1) * 4096] = row.bits
    return bytes(bitmap)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, n, total, length)``: every phrase of up to ``LONGEST`` words that occurs
    ``min_count`` times or more in a language, its occurrences, and all words of the language.

    ``docs`` has ``lang`` and ``text``. A null text has no words, a null language is ``und``. A-Z count
    as a-z, a word is a run of characters other than spaces and tabs, and a phrase does not
    cross the characters ``.,;:!?`` or a line break. Overlapping occurrences all count.
    """
    chunks = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _chunks, "lang string, own int, chunk string")
    dictionary = Stored(chunks.groupBy("lang", "own", "chunk").agg(F.count("*").alias("n")), "phrase_chunks")
    usual = []
    for length in range(1, HASHED + 1):
        usual.append(_usual(dictionary.rows, min_count, length, usual[-1] if usual else None))
    counts = dictionary.rows.mapInArrow(_phrase_counter(usual), "lang string, phrase string, n long").groupBy(
        "lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    totals = dictionary.rows.groupBy("lang").agg(F.expr("sum(own * n)").alias("total"))
    found = saved(counts.join(totals, "lang").withColumn("length", F.expr("size(split(phrase, ' '))")), "phrases")
    dictionary.remove()
    return found


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of two to ``LONGEST`` words of each language, by how far their parts attract.

    A phrase is cut in two where its parts attract least: ``a`` counts the phrase, ``l`` and ``r`` its
    parts, ``n`` all words of the language, and ``score`` is a thousand times ``a * n / (l * r)``, rounded
    down. Of equal cuts the first counts. Phrases that stand within a longer one in ``absorbed``
    percent of their occurrences or more are left out.
    """
    counts = phrase_counts(docs, min_count)
    phrases = counts.where("length > 1").selectExpr("lang", "phrase", "length", "n AS a", "total AS n", "split(phrase, ' ') AS w")

    # Where a longer phrase is as frequent, all occurrences of its parts lie in it.
    within = phrases.where("length > 2").selectExpr(
        "lang", "a", "explode(flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1), "
        "i -> array_join(slice(w, i, k), ' '))))) AS phrase").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(within, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {int(absorbed)} * a")

    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    cuts = kept.selectExpr(
        "lang", "phrase", "a", "n", "explode(transform(sequence(1, length - 1), k -> struct(k, "
        "array_join(slice(w, 1, k), ' ') AS head, array_join(slice(w, k + 1, length), ' ') AS tail))) AS cut").select(
        "lang", "phrase", "a", "n", "cut.*")
    cuts = cuts.join(part.selectExpr("lang", "part AS head", "f AS l"), ["lang", "head"]).join(
        part.selectExpr("lang", "part AS tail", "f AS r"), ["lang", "tail"])
    whole = "CAST({} AS DECIMAL(15, 0))".format
    scored = cuts.withColumn("score", F.expr(
        f"(1000 * {whole('a')} * {whole('n')}) DIV ({whole('l')} * {whole('r')})"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("c")).select(
        "lang", "phrase", "a", "c.l", "c.r", "n", "c.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    for group in (["lang", share], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(read(spark, folder, "documents"))

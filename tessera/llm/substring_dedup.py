"""Remove passages that recur anywhere in the corpus.

A window is ``width`` consecutive words of one document. Every word that lies in a window whose
word sequence also starts elsewhere, in the same or another document, is removed.

1. *Find.* In each window the word run (``ANCHOR_WORDS`` long) with the smallest hash is its anchor.
   Equal windows have equal anchors, so only windows around anchors that recur can recur. Anchors
   are about a fourteenth of all words.
2. *Confirm.* The windows around recurring anchors are compared over the whole corpus, which
   leaves the recurring passages of each document.
3. *Locate.* Documents are dealt out by key. Each task compiles the passages of its own
   documents into Aho-Corasick automata over word numbers, a bounded number of words each, and
   streams those documents through them; what an automaton matches is removed.

An automaton so holds all that its documents can match, and no document visits another shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.recurring import Keys, bucket_count, recurring
from tessera.llm.tables import read, row_key
from tessera.llm.words import run_hashes, run_starts, slices, word_hashes

ANCHOR_WORDS = 8
#: Words of passages that one automaton holds, at about 100 bytes each.
AUTOMATON_WORDS = 500_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FAR = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that are the smallest of some window."""
    if len(words) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    short = min(ANCHOR_WORDS, width)
    runs = run_hashes(words, short)
    span = width - short + 1
    least = _sliding(runs, span, np.minimum)
    # A window over two texts has no anchor: 0 is below every run it could be compared with.
    least = np.where(run_starts(bounds, width), least, 0)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    at = np.flatnonzero(_sliding(padded, span, np.maximum) == runs)
    return at, runs[at]


def _per_text(at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the ascending places lie in each text, and the places within their text."""
    edges = np.searchsorted(at, bounds)
    counts = np.diff(edges)
    return counts, at - np.repeat(bounds[:-1], counts)


def _places(column: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """A mask over all words of the places that come packed with each text."""
    mask = np.zeros(int(bounds[-1]), bool)
    for first, packed in zip(bounds, column.to_pylist()):
        for piece in packed or ():
            mask[first + np.frombuffer(piece, np.int32)] = True
    return mask


def remove_recurring(docs: DataFrame, column: str = "text", width: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``clean_text``, the text without its recurring
    passages. White space around kept words stays.

    A null text has no words and stays null; a text under ``width`` words is unchanged. Rows that
    repeat are separate documents, so a repeated text of ``width`` words or more is emptied
    everywhere. Null and repeated ids do no harm. The three new columns replace columns of the
    same names.
    """
    new = ["n_words", "n_removed", "clean_text"]
    names = [c for c in docs.columns if c not in new]
    # Other columns travel under numbered names, so that none can clash with those used here.
    carried = {f"c{i}": c for i, c in enumerate(names) if c != column}
    hashed = [c for c, kind in docs.dtypes if c in names and "map<" not in kind]
    rows = docs.select(row_key(*hashed).alias("row_key"), F.col(column).alias("words_of"),
                       *[F.col(c).alias(n) for n, c in carried.items()])
    texts = rows.select("row_key", "words_of")
    buckets = bucket_count(texts, "words_of")

    def anchor_keys(part: pa.RecordBatch) -> Keys:
        words, bounds = word_hashes(part.column("words_of"))
        at, keys = _anchors(words, bounds, width)
        counts, places = _per_text(at, bounds)
        return Keys(counts, keys, places)

    def window_keys(part: pa.RecordBatch) -> Keys:
        words, bounds = word_hashes(part.column("words_of"))
        if len(words) < width:
            return Keys(np.zeros(part.num_rows, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
        seen = np.append(0, np.cumsum(_places(part.column("places"), bounds)))
        starts = len(words) - width + 1
        reach = width - min(ANCHOR_WORDS, width) + 1
        near = seen[reach:reach + starts] > seen[:starts]
        at = np.flatnonzero(near & run_starts(bounds, width))
        counts, places = _per_text(at, bounds)
        return Keys(counts, run_hashes(words, width)[at], places)

    def found(keys: DataFrame) -> DataFrame:
        return keys.groupBy("row_key").agg(F.collect_list("at").alias("places")).hint("shuffle_hash")

    anchors = found(recurring(texts, "words_of", anchor_keys, buckets))
    windows = found(recurring(texts.join(anchors, "row_key"), "words_of", window_keys, buckets))
    located = rows.join(windows, "row_key", "left").drop("row_key")
    schema = located.drop("places").schema.add("n_words", "long").add("n_removed", "long").add("clean_text", "string")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words_of"):
            yield _locate(part, width)

    back = {c: n for n, c in carried.items()} | {column: "words_of"}
    return located.mapInArrow(locate, schema).select(*[F.col(back[c]).alias(c) for c in names], *new)


def _locate(part: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Cut what the automata match out of the texts of one slice."""
    texts, places = part.column("words_of"), part.column("places").to_pylist()
    _, bounds = word_hashes(texts)
    removed, clean = np.zeros(part.num_rows, np.int64), texts.to_pylist()
    numbers: dict[bytes, int] = {}
    shard: list[tuple[int, bytes, tuple[int, ...]]] = []
    passages: set[tuple[int, ...]] = set()
    size = 0

    def settle() -> None:
        if not passages:
            return
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        for passage in passages:
            automaton.add_word(passage)
        automaton.make_automaton()
        for i, raw, words in shard:
            edge = np.zeros(len(words) + 1, np.int64)
            for end, length in automaton.iter(words):
                edge[end + 1 - length] += 1
                edge[end + 1] -= 1
            covered = np.cumsum(edge[:-1]) > 0
            removed[i] = covered.sum()
            clean[i] = _without(raw, covered)

    for i, pieces in enumerate(places):
        if not pieces:
            continue
        raw = clean[i].encode()
        words = tuple(numbers.setdefault(w, len(numbers)) for w in _WORD.findall(raw))
        starts = np.sort(np.concatenate([np.frombuffer(p, np.int32) for p in pieces]))
        # Windows that touch or overlap form one passage.
        breaks = np.flatnonzero(np.diff(starts) > 1) + 1
        for run in np.split(starts, breaks):
            passage = words[run[0]:run[-1] + width]
            if passage not in passages:
                passages.add(passage)
                size += len(passage)
        shard.append((i, raw, words))
        if size >= AUTOMATON_WORDS:
            settle()
            shard, passages, size = [], set(), 0
    settle()
    kept = [n for n in part.schema.names if n != "places"]
    return pa.RecordBatch.from_arrays(
        [*map(part.column, kept), pa.array(np.diff(bounds)), pa.array(removed), pa.array(clean, pa.string())],
        [*kept, "n_words", "n_removed", "clean_text"],
    )


def _without(raw: bytes, covered: np.ndarray) -> str:
    """The text without the covered words and the white space after each."""
    spans = np.array([m.span() for m in _WORD.finditer(raw)])
    after = np.append(spans[1:, 0], len(raw))
    cuts = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    out, start = [], 0
    for first, last in zip(cuts[::2], cuts[1::2]):
        out.append(raw[start:spans[first, 0]])
        start = after[last - 1]
    return b"".join([*out, raw[start:]]).decode()


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as recurring, and a SHA-256 of the kept words joined by
    one space (``doc_id, n_words, n_removed, kept_sha256``)."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("clean_text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return remove_recurring(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )

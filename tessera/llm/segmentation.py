"""SentencePiece encoding with a BPE model, N-best segmentation, and decoding.

Spaces only begin pieces and no piece holds a line end, so every word, with the spaces before it, stands
for itself. Its encoding follows the model's merges, as the model was trained to be read.

The scores in a BPE model only rank merges. Segmentations are therefore compared by the
log-probability of their pieces, from how often each occurs in the encoded corpus. A word's piece lattice
is searched twice: a forward Viterbi pass gives the best score up to every position, and an
A-star search runs from the end backwards with those scores as its heuristic. They are exact, so
complete segmentations leave the queue in order of score, and the search stops after the wanted number.
Words of equal length are searched side by side, one numpy row each. The most probable segmentations of a
text combine those of its words.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from bisect import insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain, compress, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.tables import read
from tessera.llm.words import slices

SPACE = "▁"
#: Log-probabilities are multiples of one over this, so that sums are exact and equal ones tie.
SCORE_STEPS = 1 << 20
#: Distinct words that a task counts before it encodes them, and how many it encodes at a time.
COUNTED = 200_000
ENCODED = 20_000
#: Words whose segmentations one Python worker remembers, from task to task. When there are more, the half most used stays.
REMEMBERED = 300_000
#: Bytes of text that are segmented in one go. What is worked out for their words takes many times as much for a moment.
TEXT_BYTES = 2 << 20
#: Longer words are searched one at a time.
SIDE_BY_SIDE = 32
#: Lattice cells of the words that are searched side by side.
CELLS = 1 << 20
#: More than any word of that length can cost, in steps of the score; and the entry that none was reached from.
NEVER = 1 << 29
NOWHERE = (1 << 27) - 1
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_PLAIN = re.compile(f"{SPACE}?[!-~\u00a1-\u024f]+")

Path = tuple[float, tuple[int, ...]]


class Lists(NamedTuple):
    """Lists of numbers, one after another; list i ends where ``starts[i + 1]`` says."""

    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[Sequence[int]]) -> Lists:
        starts = np.cumsum([0, *map(len, lists)])
        return cls(np.fromiter(chain.from_iterable(lists), np.int32, starts[-1]), starts)

    @classmethod
    def joined(cls, parts: Sequence[Lists]) -> Lists:
        """All lists of several sets of lists."""
        before = np.cumsum([0, *(len(p.items) for p in parts)])
        return cls(np.concatenate([p.items for p in parts]), np.concatenate(
            [[0], *(p.starts[1:] + n for p, n in zip(parts, before))]))

    def take(self, rows: np.ndarray) -> Lists:
        sizes = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(sizes))
        return Lists(self.items[np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])], starts)


def _arrow(lists: Sequence[np.ndarray]) -> pa.ListArray:
    """Lists of piece ids as an Arrow column."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lists)]).astype(np.int32), np.concatenate([np.empty(0, np.int32), *lists]))


class _Rows(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        return row


class Encoded(NamedTuple):
    """Piece ids of a text's encoding, and its most probable segmentations with their scores, best first."""

    pieces: np.ndarray
    scores: list[float]
    segmentations: list[np.ndarray]


class Segmenter:
    """Encodes texts with a BPE model with byte pieces, and finds their ``best`` most probable segmentations.

    ``counts`` says how often each piece id occurs; without it, all pieces are equally likely.
    """

    def __init__(self, model: str, best: int = 3, counts: Mapping[int, int] | None = None):
        pieces = self.pieces = SentencePieceProcessor(model_file=model)
        self.best = best
        self.text = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.text) if pieces.is_byte(i)}
        counts = counts or {}
        # One more of each, so that pieces the corpus lacks are possible too.
        total = math.log(sum(counts.values()) + len(self.text))
        self.score = [round((math.log(counts.get(i, 0) + 1) - total) * SCORE_STEPS) / SCORE_STEPS
                      for i in range(len(self.text))]
        self.ids = {p: (i, self.score[i]) for i, p in enumerate(self.text)
                    if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}
        self.merges = {p: -pieces.get_score(i) for p, (i, _) in self.ids.items()}
        # Pieces, and beginnings of longer ones as None.
        self.begins = {p[:n]: None for p in self.ids for n in range(1, len(p))} | self.ids
        letters = [bytes((i,)) for i in range(256)]
        of_byte = {i: letters[b] for b, i in self.bytes.items()}
        spelled = [of_byte.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(self.text)]
        self.spelled = Lists(np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]))
        # The beginnings as a tree: from a node (its number times 2^21) and the next character to a node.
        nodes = {"": 0} | {p: n for n, p in enumerate(self.begins, 1)}
        steps = sorted(((nodes[p[:-1]] << 21) + ord(p[-1]), n) for p, n in nodes.items() if p)
        self.steps, self.nodes = np.array(steps, np.int64).T.copy()
        self.piece_of = np.array([-1, *(found[0] if found else -1 for found in self.begins.values())], np.int32)
        self.cost = np.array([-score * SCORE_STEPS for score in self.score]).astype(np.int64)
        self.forget()

    def forget(self) -> None:
        """Start without known words. A word's row tells its encoding, and the scores and pieces of its best segmentations."""
        none = Lists(np.empty(0, np.int32), np.zeros(1, np.int64))
        self.rows, self.coded, self.scores, self.ranks = _Rows(), none, np.empty((0, self.best)), [none] * self.best
        self.uses = np.empty(0, np.int64)

    def forget_rare(self) -> None:
        """Keep the words used most, half as many as may be remembered; earlier uses count half from now on."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2])
        stays = np.zeros(len(self.uses), bool)
        stays[kept] = True
        self.rows = _Rows(zip(compress(self.rows, stays.tolist()), range(len(kept))))
        self.coded, self.scores, self.uses = self.coded.take(kept), self.scores[kept], self.uses[kept] // 2
        self.ranks = [rank.take(kept) for rank in self.ranks]

    def merged(self, word: str) -> tuple[int, ...]:
        """Piece ids of a word in the model's encoding: the first merge goes first, of equals the leftmost."""
        parts, size, merges = list(word), len(word), self.merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < size:
                both = parts[left] + parts[right]
                if both in merges:
                    heapq.heappush(queue, (merges[both], left, right, both))

        for i in range(size - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, both = heapq.heappop(queue)
            # Parts that went into another merge since are empty or longer.
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != len(both):
                continue
            parts[left], parts[right] = both, ""
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        out: list[int] = []
        for part in filter(None, parts):
            out.extend((self.ids[part][0],) if part in self.ids else (self.bytes[b] for b in part.encode()))
        return tuple(out)

    def word(self, word: str) -> list[Path]:
        """Scores and piece ids of the most probable segmentations of one word, best first."""
        size, begins = len(word), self.begins
        ends: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        forward = [0.0] + [-1e300] * size
        for i in range(size):
            here = forward[i]
            for j in range(i + 1, size + 1):
                found = begins.get(word[i:j], 0)
                if found == 0:
                    break
                if found:
                    ends[j].append((i, found[1], found[:1]))
                    if here + found[1] > forward[j]:
                        forward[j] = here + found[1]
            if not ends[i + 1] or ends[i + 1][-1][0] != i:
                raw = tuple(self.bytes[b] for b in word[i].encode())
                score = sum(self.score[b] for b in raw)
                ends[i + 1].append((i, score, raw))
                forward[i + 1] = max(forward[i + 1], here + score)
        # Queue: minus (score behind + best score before), position, order of arrival, score behind, pieces behind. Each
        # entry ends in a segmentation of just that score, so no more of them are kept than are still wanted.
        queue: list[tuple] = [(-forward[size], size, 0, 0.0, None)]
        out: list[Path] = []
        arrived = 0
        while queue and len(out) < self.best:
            _, at, _, behind, pieces = queue.pop(0)
            if not at:
                ids: list[int] = []
                while pieces:
                    piece, pieces = pieces
                    ids.extend(piece)
                out.append((behind, tuple(ids)))
                continue
            wanted = self.best - len(out)
            for start, score, piece in ends[at]:
                estimate = -(behind + score + forward[start])
                if len(queue) < wanted or estimate < queue[-1][0]:
                    arrived += 1
                    insort(queue, (estimate, start, arrived, behind + score, (piece, pieces)))
                    del queue[wanted:]
        return out

    def lattice(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word, start, end and id of every piece that stands somewhere in words of equal length."""
        count, size = letters.shape
        word, start = (at.ravel() for at in np.indices((count, size)))
        node = np.zeros(len(word), np.int64)
        found = []
        for end in range(size):
            inside = start + end < size
            word, start, node = word[inside], start[inside], node[inside]
            wanted = (node << 21) + letters[word, start + end]
            at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = np.flatnonzero(self.steps[at] == wanted)
            word, start, node = word[known], start[known], self.nodes[at[known]]
            piece = self.piece_of[node]
            whole = np.flatnonzero(piece >= 0)
            found.append((word[whole], start[whole], start[whole] + end + 1, piece[whole]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def side_by_side(self, words: list[str]) -> tuple[np.ndarray, list[Lists], np.ndarray]:
        """What :meth:`word` finds, for many words of equal length: scores (minus infinity for those that a word lacks)
        and pieces by rank. The last array tells the words that need byte pieces, for which nothing is found.

        An entry of a queue is one number: its estimate in steps of the score, its position (6 bits), and which
        entry it was reached from (27 bits). Smaller numbers go first.
        """
        count, size, best = len(words), len(words[0]), self.best
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(count, size)
        word, start, end, piece = self.lattice(letters)
        pieces = np.full((count, size + 1, size), -1, np.int32)
        pieces[word, end, start] = piece
        costs = np.full((size + 1, size, count), NEVER)
        costs[end, start, word] = self.cost[piece]
        raw = (costs[np.arange(1, size + 1), np.arange(size)] == NEVER).any(axis=0)
        before = np.zeros((size + 1, count), np.int64)
        for end in range(1, size + 1):
            before[end] = (before[:end] + costs[end, :end]).min(axis=0)
        # By word and position: what an entry gains by going on to each start.
        onward = np.minimum(costs + before[:size], NEVER) - before[:, None]
        onward = np.ascontiguousarray(((onward << 33) + (np.arange(size) << 27)[:, None]).transpose(2, 0, 1))

        score, ends, done = np.full((count, best), -np.inf), np.full((count, best), -1), np.zeros(count, np.int64)
        live = np.flatnonzero(~raw)
        queue = [(before[size, live] << 33) + (size << 27) + NOWHERE, *(np.full(len(live), NEVER << 33) for _ in range(best - 1))]
        log: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        logged = 0
        while len(live):
            first, at = queue[0], (queue[0] >> 27) & 63
            log.append((live, at, first & NOWHERE))
            whole = np.flatnonzero(at == 0)
            rows = live[whole]
            score[rows, done[rows]], ends[rows, done[rows]] = -(first[whole] >> 33) / SCORE_STEPS, logged + whole
            done[rows] += 1
            # Nothing ends at position 0, so complete segmentations only leave the queue.
            offers = onward[live, at].T + (((first >> 33) << 33) + np.arange(logged, logged + len(live)))
            queue = [*queue[1:], np.full(len(live), NEVER << 33)]
            for offer in offers:
                for k in range(best):
                    queue[k], offer = np.minimum(queue[k], offer), np.maximum(queue[k], offer)
            logged += len(live)
            on = np.flatnonzero((done[live] < best) & (queue[0] < NEVER << 32))
            live, queue = live[on], [entries[on] for entries in queue]

        word, at, link = (np.concatenate(column) for column in zip(*log)) if log else [np.empty(0, np.int64)] * 3
        ranks = []
        for k in range(best):
            ids, on = np.full((count, size), -1, np.int32), np.flatnonzero(ends[:, k] >= 0)
            entry = ends[on, k]
            for n in range(size):
                came = link[entry]
                going = np.flatnonzero(came != NOWHERE)
                on, entry, came = on[going], entry[going], came[going]
                ids[on, n] = pieces[on, at[came], at[entry]]
                entry = came
            there = ids >= 0
            ranks.append(Lists(ids[there], np.append(0, np.cumsum(there.sum(axis=1)))))
        return score, ranks, raw

    def encodings(self, words: list[str]) -> Iterator[tuple[str, Sequence[int]]]:
        """Words with the piece ids of the model's encoding."""
        # The library puts one space before a text, so it can encode most words that follow one, and others after a line end.
        after_space, others, odd = [], [], []
        for word in words:
            (odd if not _PLAIN.fullmatch(word) else after_space if word[0] == SPACE else others).append(word)
        yield from zip(after_space, self.pieces.encode([w[1:] for w in after_space], num_threads=1))
        line_end = len(self.pieces.encode("\n"))
        yield from ((w, ids[line_end:]) for w, ids in zip(others, self.pieces.encode(["\n" + w for w in others], num_threads=1)))
        yield from ((w, self.merged(w)) for w in odd)

    def ranked(self, words: list[str]) -> tuple[np.ndarray, list[Lists]]:
        """Scores and pieces of the most probable segmentations of words that come in order of length.

        Scores are ``[word, rank]``, minus infinity where a word has no more segmentations, and pieces have a list per rank.
        """
        scores, parts = [], []
        for size, same in groupby(words, len):
            group = list(same)
            step = max(1, CELLS // (size * (size + 1))) if size <= SIDE_BY_SIDE else len(group)
            for first in range(0, len(group), step):
                some = group[first:first + step]
                if size <= SIDE_BY_SIDE and self.best > 1:
                    score, ranks, alone = self.side_by_side(some)
                else:
                    score, ranks, alone = np.full((len(some), self.best), -np.inf), [], np.ones(len(some), bool)
                if alone.any():
                    lists = [np.split(r.items, r.starts[1:-1]) for r in ranks] or [[()] * len(some) for _ in range(self.best)]
                    for i in np.flatnonzero(alone):
                        for k, (value, path) in enumerate(self.word(some[i])):
                            score[i, k], lists[k][i] = value, path
                    ranks = [Lists.of(found) for found in lists]
                scores.append(score)
                parts.append(ranks)
        return np.concatenate(scores), [Lists.joined(found) for found in zip(*parts)]

    def learn(self, words: list[str]) -> None:
        """Remember the encoding and the best segmentations of new words, given in the order of their rows."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        back = np.empty(len(words), np.int64)
        back[order] = np.arange(len(words))
        scores, ranks = self.ranked([words[i] for i in order])
        known = dict(self.encodings(words))
        self.coded = Lists.joined([self.coded, Lists.of([known[w] for w in words])])
        self.scores = np.concatenate([self.scores, scores[back]])
        self.ranks = [Lists.joined([old, new.take(back)]) for old, new in zip(self.ranks, ranks)]

    def encode_all(self, texts: Sequence[str] | pa.Array) -> list[Encoded]:
        """The encoding and the most probable segmentations of each text."""
        if len(self.rows) > REMEMBERED:
            self.forget_rare()
        known = len(self.rows)
        distinct, which, bounds = distinct_words(spaced(texts))
        words = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))[which]
        if len(self.rows) > known:
            self.learn(list(islice(self.rows, known, None)))
        uses = np.bincount(words, minlength=len(self.rows))
        uses[:known] += self.uses
        self.uses = uses
        coded, top = self.coded.take(words), self.ranks[0].take(words)
        loss = (self.scores[:, 0] - self.scores[:, 1])[words] if self.best > 1 else np.full(len(words), np.inf)
        score = np.append(0, np.cumsum(self.scores[words, 0]))
        out = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            # Only words whose second choice costs least can differ within the best few.
            close = start + np.argsort(loss[start:end], kind="stable")[:self.best - 1]
            choices: list[tuple[float, int, tuple[tuple[int, int], ...]]] = [(0.0, 0, ())]
            for at in close[loss[close] < np.inf].tolist():
                others = self.choices(int(words[at]))
                choices = heapq.nsmallest(self.best, (
                    (cost + c, more + m, (*picks, (at, k)) if k else picks) for cost, more, picks in choices for c, m, k in others))
            segmentations = []
            for _, _, picks in choices:
                parts, done = [], start
                for at, k in sorted(picks):
                    rank, word = self.ranks[k], words[at]
                    parts += [top.items[top.starts[done]:top.starts[at]], rank.items[rank.starts[word]:rank.starts[word + 1]]]
                    done = at + 1
                segmentations.append(np.concatenate([*parts, top.items[top.starts[done]:top.starts[end]]]))
            total = float(score[end] - score[start])
            out.append(Encoded(
                coded.items[coded.starts[start]:coded.starts[end]], [total - cost for cost, _, _ in choices], segmentations))
        return out

    def choices(self, word: int) -> list[tuple[float, int, int]]:
        """What each segmentation of a known word loses against the best one, how many more pieces it has, and its rank."""
        scores = self.scores[word].tolist()
        sizes = [int(r.starts[word + 1] - r.starts[word]) for r in self.ranks]
        return [(scores[0] - s, n - sizes[0], k) for k, (s, n) in enumerate(zip(scores, sizes)) if s > -math.inf]

    def encode(self, text: str) -> Encoded:
        """The encoding and the most probable segmentations of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for; ``SPACE`` itself comes back as a space."""
        return self.spelled.take(ids).items.tobytes().decode(errors="replace")[1:]

    def restored(self, pieces: Sequence[np.ndarray], texts: pa.Array) -> pa.Array:
        """Whether decoding the piece ids of each text gives it back."""
        letters, starts = self.spelled.take(np.concatenate([np.empty(0, np.int32), *pieces]))
        ends = starts[np.cumsum([0, *map(len, pieces)])].astype(np.int64)
        decoded = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        return pc.equal(decoded, spaced(texts).cast(pa.large_binary()))


@lru_cache(1)
def _segmenter(model: str, best: int, counts: tuple[tuple[int, int], ...]) -> Segmenter:
    return Segmenter(model, best, dict(counts))


def words_of(text: str) -> list[str]:
    """The parts of a text that are encoded by themselves."""
    return _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def spaced(texts: Sequence[str] | pa.Array) -> pa.Array:
    """Texts as they are encoded: with one more space in front, unless they are empty or null, and ``SPACE`` as a space."""
    given = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    plain = pc.replace_substring(pc.fill_null(given.cast(pa.large_string()), ""), SPACE, " ")
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    return pc.if_else(pc.equal(plain, nothing), nothing, pc.binary_join_element_wise(space, plain, nothing))


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """What :func:`words_of` finds in :func:`spaced` texts: the distinct words in order of appearance, which of them
    stands at each place, and at which place each text begins and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space, line = data == 32, data == 10
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = line[1:] | line[:-1] | (space[1:] & ~space[:-1])
    first[offsets] = True
    starts = np.flatnonzero(first)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
    distinct = pc.replace_substring(words.dictionary, " ", SPACE).to_numpy(zero_copy_only=False).tolist()
    return distinct, words.indices.to_numpy(), np.searchsorted(starts, offsets)


def piece_counts(docs: DataFrame, model: str, column: str = "text") -> dict[int, int]:
    """How often each piece id occurs in the encoded texts of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, words = _segmenter(model, 1, ()), Counter()
        pieces = np.zeros(len(segmenter.text), np.int64)

        def settle() -> None:
            left = iter(words)
            while some := list(islice(left, ENCODED)):
                coded = dict(segmenter.encodings(some))
                ids = Lists.of(list(coded.values()))
                np.add.at(pieces, ids.items, np.repeat([words[w] for w in coded], np.diff(ids.starts)).astype(np.int64))
            words.clear()

        for part in slices(batches, "words_of", TEXT_BYTES):
            distinct, which, _ = distinct_words(spaced(part.column("words_of")))
            words.update(dict(zip(distinct, np.bincount(which, minlength=len(distinct)).tolist())))
            if len(words) > COUNTED:
                settle()
        settle()
        found = np.flatnonzero(pieces)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(pieces[found])], ["piece", "n"])

    found = docs.selectExpr(f"`{column}` AS words_of").mapInArrow(count, "piece int, n long")
    return {r.piece: r.total for r in found.groupBy("piece").agg(F.sum("n").alias("total")).collect()}


def segmented(docs: DataFrame, model: str, column: str = "text", best: int = 3, key: str = "doc_id") -> DataFrame:
    """``(<key>, pieces, scores, sizes, segmentations, restored)`` for every row of ``docs``.

    ``pieces`` are the ids of the model's encoding. ``segmentations`` are the piece ids of the ``best`` most
    probable segmentations, best first, and fewer where a text has fewer; ``scores`` and ``sizes`` are their
    log-probabilities and piece counts. Pieces are counted over all rows first, so ``docs`` is read twice. ``restored``
    says whether decoding gives the text back. A null or empty text has no pieces. Rows that repeat, and rows
    without an id, are encoded like any other; other columns are not read. ``model`` is the path of
    a model file that every executor can read.
    """
    schema = f"`{key}` {dict(docs.dtypes)[key]}, pieces array<int>, scores array<double>, sizes array<int>, segmentations array<array<int>>, restored boolean"

    counts = tuple(sorted(piece_counts(docs, model, column).items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model, best, counts)
        for part in slices(batches, "words_of", TEXT_BYTES):
            coded = segmenter.encode_all(part.column("words_of"))
            same = segmenter.restored([c.pieces for c in coded], part.column("words_of"))
            ranked = [s for c in coded for s in c.segmentations]
            ends = np.cumsum([0, *(len(c.segmentations) for c in coded)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), _arrow([c.pieces for c in coded]),
                 pa.array([c.scores for c in coded], pa.list_(pa.float64())),
                 pa.array([[len(s) for s in c.segmentations] for c in coded], pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(ends, _arrow(ranked)), same],
                [key, "pieces", "scores", "sizes", "segmentations", "restored"])

    return docs.selectExpr(f"`{key}`", f"`{column}` AS words_of").mapInArrow(encode, schema)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, with its three most probable segmentations and their scores and sizes."""
    return segmented(read(spark, folder, "documents"), model or default_model())

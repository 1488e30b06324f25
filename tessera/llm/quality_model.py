"""Text quality scored by an additive model that can be read as a set of tables.

Each text is described by a few dozen numbers: shares of kinds of characters, word lengths, how much
repeats. Every number falls in one of at most ``BINS`` bins, and the model holds a table per number, and one
for each of a few pairs of numbers, with what a bin adds to the log odds of good quality. The tables are
learned by boosting shallow trees: turn by turn each table gets a small step towards what the others
leave unexplained. Scoring is a look-up and a sum, for a whole batch of texts at once.

Statistics are computed for whole texts, once, where these are read. Only they are stored. The model is
fitted on labelled rows, at most about ``MAX_TRAINING_ROWS`` of them, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tessera.llm.tables import read, saved
from tessera.llm.words import mix, run_hashes, run_starts, slices, word_hashes

#: Labelled rows the model is fitted on, drawn by a hash of their values if there are more.
MAX_TRAINING_ROWS = 50_000
BINS = 32
TURNS = 150
PAIRS = 6
PAIR_TURNS = 60
STEP = 0.1
#: Added to the weight of every leaf, so that a few rows cannot move it far.
CAUTION = 2.0
GOOD_FROM = 0.3

#: Kinds of bytes whose shares describe a text.
KINDS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "stops": ".,;:", "shouts": "!?", "marks": "#*$%&|<>",
    "brackets": "()[]{}'\"", "other marks": "+-/=@\\^_`~", "lines": "\n\r", "spaces": " \t\v\f",
}
FEATURES = [
    *KINDS, "non-ASCII", "log of words", "word length", "spread of word length", "distinct words", "most frequent word", "word after itself",
    "words in repeated runs", "repeated lines", "log of words a line",
]
_KIND = np.zeros(256, np.int64)
for _number, _characters in enumerate(KINDS.values(), 1):
    _KIND[[ord(c) for c in _characters]] = _number
_KIND[192:] = len(KINDS) + 1
_RUN = 8


def _repeats(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per owner the distinct values and the count of the most frequent one, and per value its count."""
    keys = mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    most = np.zeros(n)
    np.maximum.at(most, owner[first], counts)
    return np.bincount(owner[first], minlength=n), most, counts[place]


def describe(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text. A null text counts as empty."""
    n = len(texts)
    flat = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(flat.buffers()[1], np.int64, n + 1, flat.offset * 8)
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    kinds = np.bincount(
        np.repeat(np.arange(n) * (len(KINDS) + 2), sizes) + _KIND[data], minlength=n * (len(KINDS) + 2)
    ).reshape(n, -1)[:, 1:]
    words, bounds = word_hashes(flat)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    n_words = np.diff(bounds)
    some = np.maximum(n_words, 1)

    is_space = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    text_of = np.repeat(np.arange(n), sizes)
    starts = np.flatnonzero(~is_space & np.concatenate([[True], is_space[:-1] | (text_of[1:] != text_of[:-1])])[:len(data)])
    stops = np.flatnonzero(~is_space & np.concatenate([is_space[1:] | (text_of[1:] != text_of[:-1]), [True]])[:len(data)]) + 1
    length = stops - starts
    mean = np.bincount(owner, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, n) / some - mean ** 2, 0))

    distinct, most, _ = _repeats(words, owner, n)
    twice = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n) if len(words) else np.zeros(n)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= _RUN:
        at = np.flatnonzero(run_starts(bounds, _RUN))
        at = at[_repeats(run_hashes(words, _RUN)[at], owner[at], n)[2] > 1]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + _RUN, -1)
    in_runs = np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=n)

    # A line is the sequence of its words.
    line = np.concatenate([[0], np.cumsum(data == 10)])[starts] + owner
    heads = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])[:len(line)])
    if len(heads):
        place = np.arange(len(words)) - np.repeat(heads, np.diff(np.append(heads, len(words))))
        lines = np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), heads)
        n_lines, (distinct_lines, _, _) = np.bincount(owner[heads], minlength=n), _repeats(lines, owner[heads], n)
    else:
        n_lines = distinct_lines = np.zeros(n)
    return np.column_stack([
        kinds / np.maximum(sizes, 1)[:, None], np.log1p(n_words), mean, spread, distinct / some, most / some, twice / some,
        in_runs / some, 1 - distinct_lines / np.maximum(n_lines, 1), np.log1p(n_words / np.maximum(n_lines, 1)),
    ])


def described(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the array ``features`` in place of the text."""
    kept = [c for c in docs.columns if c not in (column, "features")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            table = describe(part.column(column))
            lists = pa.ListArray.from_arrays(np.arange(0, table.size + 1, len(FEATURES), dtype=np.int32), table.ravel())
            yield pa.record_batch([*(part.column(c) for c in kept), lists], [*kept, "features"])

    schema = StructType([*(docs.schema[c] for c in kept), StructField("features", ArrayType(DoubleType()))])
    return docs.select(*kept, column).mapInArrow(add, schema)


@dataclass
class AdditiveModel:
    """Log odds of good quality as a sum: ``base``, a value per feature and bin, a value per pair of bins."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, features[:, j], "right") for j, edges in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins = self.bins(features)
        odds = np.full(len(features), self.base)
        for table, spots in zip(self.tables, bins):
            odds += table[spots]
        for (i, j), table in self.pairs.items():
            odds += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-odds))


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull ** 2 / (weight + CAUTION)


def _tree(pull: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value per bin of the best tree with ``depth`` levels of splits over ordered bins."""
    left, left_weight = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1]
    total, total_weight = pull.sum(), weight.sum()
    if depth and len(left):
        gains = _gain(left, left_weight) + _gain(total - left, total_weight - left_weight)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(total, total_weight) + 1e-9:
            return np.concatenate([_tree(pull[:cut], weight[:cut], depth - 1), _tree(pull[cut:], weight[cut:], depth - 1)])
    return np.full(len(pull), total / (total_weight + CAUTION))


def _quarters(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both features of a pair once."""
    def parts(grid: np.ndarray) -> list[np.ndarray]:
        sums = grid.cumsum(0).cumsum(1)
        low, side, top, all_ = sums[:-1, :-1], sums[:-1, -1:], sums[-1:, :-1], sums[-1, -1]
        return [low, side - low, top - low, all_ - side - top + low]

    if min(pull.shape) < 2:
        return 0.0, np.zeros(pull.shape)
    pulls, weights = parts(pull), parts(weight)
    gains = sum(_gain(p, w) for p, w in zip(pulls, weights))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = np.zeros(pull.shape)
    for (p, w), spot in zip(zip(pulls, weights), ((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)),
                                                  (slice(i + 1, None), slice(j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        values[spot] = p[i, j] / (w[i, j] + CAUTION)
    return float(gains[i, j]), values


def fit(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of features and whether each is good (1 or 0).

    Without rows, or with rows of one kind only, every text gets the share of good rows, which two rows made up,
    one of each kind, keep between 0 and 1.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(good)) < 2:
        return model
    quantiles = np.arange(1, BINS) / BINS
    model.edges = [np.unique(np.quantile(x, quantiles, method="higher")) for x in features.T]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    bins = model.bins(features)
    odds = np.full(len(good), model.base)

    def slope(spots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return np.bincount(spots, good - chance, size), np.bincount(spots, chance * (1 - chance), size)

    for _ in range(TURNS):
        for table, spots in zip(model.tables, bins):
            values = STEP * _tree(*slope(spots, len(table)))
            table += values
            odds += values[spots]

    def grid(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(model.tables[i]), len(model.tables[j])
        return bins[i] * shape[1] + bins[j], shape

    gains = {}
    for i, j in combinations(range(len(bins)), 2):
        spots, shape = grid(i, j)
        gains[i, j] = _quarters(*(x.reshape(shape) for x in slope(spots, shape[0] * shape[1])))[0]
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pairs = {(i, j): np.zeros(grid(i, j)[1]) for i, j in chosen}
    for _ in range(PAIR_TURNS):
        for (i, j), table in model.pairs.items():
            spots, shape = grid(i, j)
            values = STEP * _quarters(*(x.reshape(shape) for x in slope(spots, table.size)))[1]
            table += values
            odds += values.ravel()[spots]
    return model


def trained(rows: DataFrame, at_most: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """The model learned from ``rows`` with ``features`` and ``good`` (1 or 0; other rows are left out)."""
    usable = rows.where("good IN (0, 1)").select("features", F.col("good").cast("int").alias("good"))
    usable = usable.withColumn("draw", F.expr("pmod(xxhash64(features), 1000000000)"))
    share = min(1.0, at_most / max(1, usable.count()))
    sample = usable.where(F.col("draw") < int(share * 1e9)).toArrow().sort_by([("draw", "ascending"), ("good", "ascending")])
    flat = sample["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit(flat.reshape(len(sample), len(FEATURES)), sample["good"].to_numpy().astype(float))


def scored(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """``rows`` with ``score``, the model's probability of good quality, in place of ``features``."""
    kept = [c for c in rows.columns if c not in ("features", "score")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            scores = model.score(flat.reshape(batch.num_rows, len(FEATURES)))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    schema = StructType([*(rows.schema[c] for c in kept), StructField("score", DoubleType())])
    return rows.select(*kept, "features").mapInArrow(add, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them.

    Documents whose id's CRC-32 is divisible by five are ``held_out``: their labels are never learned
    from, so that the scores can be checked against them.
    """
    docs = saved(described(read(spark, folder, "documents").select("doc_id", "text")).withColumn(
        "held_out", F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)")), "text_features")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    model = trained(docs.where("NOT held_out").join(labels, "doc_id"))
    return scored(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

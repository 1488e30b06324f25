"""The additive quality model: statistics against plain counting, and accuracy on held-out labels."""

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import quality_model

from ..conftest import data_root

# Made-up texts.
TEXTS = ["Ein Wort, zwei Wörter.\nEin Wort, zwei Wörter.\n\n !", "", None, " \n ", "a", "x x x " * 50, "one two three four five six seven eight nine " * 2, "É#|1"]


def test_statistics_equal_plain_counting():
    table = quality_model.describe(pa.array(TEXTS))
    for text, row in zip(TEXTS, table):
        got = dict(zip(quality_model.FEATURES, row))
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        n, size = max(1, len(words)), max(1, len(text.encode()))
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [tuple(w) for line in text.split("\n") if (w := line.split())]
        want = {
            "capitals": len(re.findall("[A-Z]", text)) / size, "marks": len(re.findall(r"[#*$%&|<>]", text)) / size,
            "non-ASCII": len(re.findall("[^\x00-\x7f]", text)) / size, "log of words": np.log1p(len(words)),
            "word length": sum(len(w.encode()) for w in words) / n, "distinct words": len(set(words)) / n,
            "spread of word length": np.std([len(w.encode()) for w in words]) if words else 0,
            "most frequent word": max(collections.Counter(words).values(), default=0) / n,
            "word after itself": sum(a == b for a, b in zip(words, words[1:])) / n, "words in repeated runs": len(covered) / n,
            "repeated lines": 1 - len(set(lines)) / max(1, len(lines)), "log of words a line": np.log1p(len(words) / max(1, len(lines))),
        }
        assert {k: got[k] for k in want} == pytest.approx(want, abs=1e-6)


def test_tables_learn_a_sum_and_a_pair():
    rng = np.random.default_rng(4)
    x = rng.random((6000, len(quality_model.FEATURES)))
    good = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)) | (x[:, 2] > 0.9)
    model = quality_model.fit(x[:4000], good[:4000].astype(float))
    assert (0, 1) in model.pairs
    assert np.mean((model.score(x[4000:]) > 0.5) == good[4000:]) > 0.95


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0]])
def test_without_both_labels_all_texts_score_alike(labels):
    scores = quality_model.fit(np.zeros((len(labels), len(quality_model.FEATURES))), np.array(labels, float)).score(
        quality_model.describe(pa.array(TEXTS)))
    assert len(set(scores)) == 1 and 0 < scores[0] < 1


def test_held_out_labels_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = quality_model.document_quality(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert len(good) > 300 and len(bad) > 50
    assert np.mean([[g.score > b.score for b in bad] for g in good]) > 0.98
    assert sum(r.predicted for r in good) >= 0.99 * len(good) and sum(r.predicted for r in bad) <= 0.1 * len(bad)


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(t, 1, "s", [0.5]) for t in TEXTS], "text string, good int, score string, features array<double>")
    rows = quality_model.described(docs)
    assert rows.columns == ["good", "score", "features"]
    scored = quality_model.scored(rows, quality_model.trained(rows))
    assert scored.columns == ["good", "score"] and scored.count() == len(TEXTS)
    assert quality_model.scored(rows.where("false"), quality_model.trained(rows.where("false"))).collect() == []

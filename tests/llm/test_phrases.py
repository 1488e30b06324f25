"""Phrase mining against counting every word run. All texts are made up."""

import collections
import random
import re

import pytest

from tessera.llm import phrases


def expected(rows, min_count: int, top: int, absorbed: int = 100) -> list[tuple]:
    counts, totals, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        usual = {p: n for p, n in found.items() if len(p) > 1 and n >= min_count}
        inner = {p[i:i + k] for p, n in usual.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * n >= absorbed * found[p[i:i + k]]}
        rated = []
        for p, n in usual.items():
            if p not in inner:
                score, k = min((1000 * n * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -n, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "Ab", "AB", "a b", "-", "x"]
    passage = " ".join(rng.choices(vocabulary, k=150))
    texts = [None, "", " \t ", "...", "one", "x " * 3000, "x, x\tx\r\nx " * 50]
    texts += ["".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\v"]) for w in rng.choices(vocabulary, k=400)) for _ in range(40)]
    texts += [f"{rng.choice(vocabulary)} {passage} {rng.choice(vocabulary)}" for _ in range(30)]
    rows = [(t, rng.choice(["en", "en", "de", None]), "p", 1) for t in texts]
    return spark.createDataFrame([*rows, rows[-1]], "text string, lang string, phrase string, n int")


@pytest.mark.parametrize(("min_count", "top", "absorbed"), [(3, 10 ** 6, 100), (12, 25, 100), (5, 300, 80)])
def test_phrases_equal_brute_force(docs, min_count, top, absorbed):
    got = sorted(tuple(r) for r in phrases.collocations(docs, min_count, top, absorbed).collect())
    want = expected([(r.lang, r.text) for r in docs.collect()], min_count, top, absorbed)
    assert len(want) > 40 and got == want


def test_chunks_do_not_depend_on_the_text_before_them(spark):
    rng = random.Random(1)
    passage = " ".join(f"p{rng.randrange(10 ** 6)}" for _ in range(2000))
    docs = spark.createDataFrame([("en", f"start {i} {passage} end") for i in range(20)], "lang string, text string")
    chunks = docs.mapInArrow(phrases._chunks, "lang string, own int, chunk string")
    # All copies share the chunks of the passage, but for the first and the last.
    assert chunks.distinct().count() < chunks.count() / 20 + 2 * 20


def test_no_phrases_without_words(docs):
    assert phrases.collocations(docs.where("text IS NULL OR text = ''")).collect() == []
    assert phrases.collocations(docs.where("false")).collect() == []

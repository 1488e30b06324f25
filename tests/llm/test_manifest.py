"""The dataset manifest against a plain tree built row by row. All rows are made up."""

import collections
import hashlib
import random

import pytest

from tessera.llm.manifest import digest, folded, manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, text string, place int, tree string, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        start = place // 3 * 3
        found += [d for k, d in enumerate(level[start:start + 3], start) if k != place]
        place //= 3
    return found


def expected(rows) -> dict:
    groups = collections.defaultdict(dict)
    for r in rows:
        mine = leaf_of(r.doc_id, r.text)
        groups[r.source][r.doc_id] = min(mine, groups[r.source].get(r.doc_id, mine))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ids = sorted(groups[name], key=lambda i: (i is not None, i or 0))
        trees[name] = ids, levels_of([groups[name][i] for i in ids])
    top = levels_of([trees[name][1][-1][0] for name in names])
    return {
        (name, i): (levels[0][k], levels[-1][0], top[-1][0], sha("".join(siblings(levels, k) + siblings(top, n))))
        for n, name in enumerate(names) for ids, levels in [trees[name]] for k, i in enumerate(ids)}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    ids = [*range(-3, 300), *(rng.randrange(-2 ** 62, 2 ** 62) for _ in range(60)), 2 ** 63 - 1, -2 ** 63, 32768 * 5, 64, 63]
    rows = [(i, rng.choice(["a", "a", "a", "ä", "b", "", None]), "en", rng.choice(["x\ny", "", "ß" * 9, None]), 1, "t", "p") for i in ids]
    rows += [(7000, "one", None, "alone", None, None, None), (None, "a", "de", "no id", 1, "", ""), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


def test_manifest_equals_a_plain_tree(docs):
    result = manifest(docs.withColumn("leaf", digest("doc_id", "text")))
    assert result.columns == ["doc_id", "source", "lang", "text", "place", "tree", "leaf", "subroot", "root", "path"]
    rows = result.withColumns({"proof": proof_digest(), "folded": folded()}).collect()
    assert len(rows) == docs.count()
    want = expected(docs.collect())
    for r in rows:
        leaf, subroot, root, proof = want[r.source, r.doc_id]
        assert (r.subroot, r.root, r.proof) == (subroot, root, proof)
        assert (r.folded == root) == (r.leaf == leaf)


def test_changed_rows_do_not_fold_to_the_root(docs):
    rows = manifest(docs.dropDuplicates(["source", "doc_id"]).withColumn("leaf", digest("doc_id", "text"))).withColumn(
        "again", digest("doc_id", "replace(text, 'x', 'z')")).withColumn("folded", folded("again")).collect()
    assert {r.folded == r.root for r in rows if "x" in (r.text or "")} == {False}
    assert {r.folded == r.root for r in rows if "x" not in (r.text or "")} == {True}


def test_manifest_of_no_and_of_one_row(spark, docs):
    assert manifest(docs.where("false").withColumn("leaf", digest("doc_id"))).collect() == []
    row = manifest(docs.where("doc_id = 7000").withColumn("leaf", digest("doc_id"))).withColumn("proof", proof_digest()).collect()[0]
    assert row.leaf == row.subroot == row.root and row.proof == sha("")

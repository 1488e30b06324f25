"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up."""

import collections
import gzip
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import fingerprints, html_wrappers, licences, quality_votes, segmentation, token_counts, warc
from tessera.llm.components import components
from tessera.llm.jaccard_join import linked_documents
from tessera.llm.source_mixing import mixed_sources
from tessera.llm.substring_dedup import remove_recurring
from tessera.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, places string, c0 int"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, loops, and texts of no or few words."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "#x", "A|b", "ein"]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, base = prose(50), prose(120)
    texts = [None, "", " \t\n ", "one", "One", "two words", "a b c d e", "x " * 90, " ".join(base), " ".join(base)]
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randrange(1, 7)):
            near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
        texts.append("\n".join([" ".join(prose(40)), "  ".join(passage[rng.randrange(20):]), " ".join(prose(30))]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[8], (None, "no id here", None, None, None)], SCHEMA)


def sets_of(text):
    words = WORD.findall((text or "").lower() if (text or "").isascii() else text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_recurring_passages_equal_brute_force(docs):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    seen = collections.Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = collections.Counter()
    for doc_id, words in rows:
        covered = {k for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        expected[doc_id, len(words), len(covered), tuple(w for k, w in enumerate(words) if k not in covered)] += 1
    result = remove_recurring(docs)
    assert result.columns == [*docs.columns, "n_words", "n_removed", "clean_text"]
    got = collections.Counter((r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.clean_text or ""))) for r in result.collect())
    assert got == expected


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, sets_of(r.text)) for r in docs.collect()]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = collections.defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)].append(doc_id)
    expected = collections.Counter(
        (doc_id, len(s), min((d for d in least[find(i)] if d is not None), default=None)) for i, (doc_id, s) in enumerate(rows))
    got = collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in linked_documents(docs).collect())
    assert got == expected


@pytest.mark.parametrize(("percent", "more"), [(75, 2), (50, 7)])
def test_short_near_duplicates_link_among_different_words(spark, percent, more):
    # Each pair has words of its own: 7 shingles, and the same 7 with some more.
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(150) for n in (11, 11 + more)]
    rows = linked_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(300)}


def test_tables_of_single_steps_go_once_links_are_known(spark, docs):
    def stored():
        return {path for path, _, _ in os.walk(f"{checkpoint_root(spark)}/tessera") if re.search("/[0-9a-f]{32}$", path)}

    before = stored()
    linked = linked_documents(docs)
    assert {path.split("/")[-2] for path in stored() - before} == {"shingles", "links"}
    assert linked.count() == docs.count()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_repeated_words_and_lines_are_counted(docs):
    for r in quality_votes.text_statistics(docs).collect():
        words, text = WORD.findall(r.text or ""), r.text or ""
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.stats.n_words, r.stats.word_chars, r.stats.n_symbols, r.stats.n_dup_lines, r.stats.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_votes_agree_with_labels(spark):
    """Labels are not used in fitting, so all of them are held out."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = quality_votes.quality_verdicts(spark, folder).join(labels.select("doc_id", "quality", "toxic").withColumnRenamed(
        "quality", "label"), "doc_id").where("not base_failed").collect()
    good = [r.kept for r in rated if r.label == 1]
    bad = [r.kept for r in rated if r.label == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["It's 10²½ d'été", "<|endoftext|> x", "ΣΑΣ привет 你好", "é İ ǅ ŉ", "a__b --- '''", " x y"]
    more = docs.sparkSession.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    for r in token_counts.with_token_counts(docs.select("doc_id", "text").union(more), path).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_segmentations_come_in_order_and_decode():
    segmenter = segmentation.Segmenter(segmentation.default_model(), best=4)
    for word in ("▁there", "▁été", "xyz"):
        every = []

        def split(rest, score, pieces, every=every):
            if not rest:
                every.append(score)
            for size in range(1, len(rest) + 1):
                if rest[:size] in segmenter.ids:
                    piece, value = segmenter.ids[rest[:size]]
                    split(rest[size:], score + value, (*pieces, piece))

        split(word, 0.0, ())
        assert [s for s, _ in segmenter.word(word)] == sorted(every, reverse=True)[:4]
    for text in ("", " ", "two  spaces\n\nand \U0001f642 signs\t", "été"):
        assert segmenter.decode(segmenter.encode(text)[0]) == text


def test_encoding_equals_the_library(docs):
    model = segmentation.default_model()
    library = SentencePieceProcessor(model_file=model)
    odd = ["the understanding of it", "  a   b\n\n     c  ", "x" * 70 + "=" * 90, "\tÉté ①ﬁ 你好", " " * 40, "1234 don't"]
    more = docs.sparkSession.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").where("doc_id <> 8").union(more)
    given = {r.doc_id: r.text or "" for r in texts.collect()}
    rows = segmentation.segmented(texts, model).collect()
    assert len(rows) == len(given)
    for r in rows:
        assert r.pieces == library.encode(given[r.doc_id]), given[r.doc_id]
        assert r.restored and r.scores == sorted(r.scores, reverse=True)
        # Segmentations differ, spell the text, and have the sizes given.
        assert len({tuple(s) for s in r.segmentations}) == len(r.scores) and [len(s) for s in r.segmentations] == r.sizes
        assert {library.decode(s) for s in r.segmentations} == {library.decode(r.pieces)}


def test_words_searched_side_by_side_and_alone_agree():
    model = segmentation.default_model()
    texts = ["a made-up line\nof words, again and again", "Éa 你好 ①x " + "ab" * 30, " ", "", "it's   so\n\n so"]
    counts = collections.Counter(i for t in texts for i in SentencePieceProcessor(model_file=model).encode(t))
    segmenter = segmentation.Segmenter(model, 4, counts)
    words = sorted({w for t in texts for w in segmentation.words_of(t)}, key=len)
    scores, ranks = segmenter.ranked(words)
    for i, word in enumerate(words):
        alone = segmenter.word(word)
        assert [s for s in scores[i].tolist() if s > float("-inf")] == [s for s, _ in alone]
        for k, (score, _) in enumerate(alone):
            ids = ranks[k].items[ranks[k].starts[i]:ranks[k].starts[i + 1]]
            assert sum(segmenter.score[p] for p in ids) == score
            assert segmenter.spelled.take(ids).items.tobytes().decode() == word.replace("▁", " ")


def test_words_of_many_texts_equal_those_of_each():
    # Made-up texts; one holds the sign that stands for a space.
    texts = ["two  spaces\n\n and a line\n", None, "", " ", "\n", "a\u2581b \u2581\n", "two two\ttwo", "Été 你好 "]
    given = pa.array(["left out", *texts])[1:]
    distinct, which, bounds = segmentation.distinct_words(segmentation.spaced(given))
    words = [distinct[i] for i in which]
    assert [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])] == [segmentation.words_of(t or "") for t in texts]
    assert distinct == list(dict.fromkeys(words))
    segmenter = segmentation.Segmenter(segmentation.default_model())
    pieces = [c.pieces for c in segmenter.encode_all(given)]
    assert segmenter.restored(pieces, given).to_pylist() == [True] * len(texts)
    assert segmenter.restored(pieces[::-1], given).to_pylist() == [False] * len(texts)


def test_words_used_most_stay_remembered(monkeypatch):
    monkeypatch.setattr(segmentation, "REMEMBERED", 40)
    bounded, fresh = (segmentation.Segmenter(segmentation.default_model()) for _ in range(2))
    for n in range(12):
        texts = [f"often used {'often ' * 9}", " ".join(f"rare{n}x{i}" for i in range(15))]
        for got, want in zip(bounded.encode_all(texts), map(fresh.encode, texts)):
            assert got.pieces.tolist() == want.pieces.tolist() and got.scores == want.scores
            assert [s.tolist() for s in got.segmentations] == [s.tolist() for s in want.segmentations]
        # One more set of texts may come on top.
        assert len(bounded.rows) <= 40 + 18
    bounded.forget_rare()
    assert len(bounded.rows) == len(bounded.uses) == 20 and {"▁often", "▁used"} <= bounded.rows.keys()


def test_pages_go_along_once(spark, capsys):
    pages = spark.createDataFrame([("<p>A made-up page</p>", 1, "http://a.example/1"), (None, 2, None)], "html string, page_id int, url string")
    found = html_wrappers.extracted(pages)
    assert found.columns == ["html", "page_id", "url", "text"]
    assert sorted(map(tuple, found.select("page_id", "html", "text").collect())) == [
        (1, "<p>A made-up page</p>", "A made-up page"), (2, None, "")]
    found.explain()
    joined = next(line for line in capsys.readouterr().out.splitlines() if "MapInArrow place" in line)
    # Beside the page: its id, its address, host and layout.
    assert joined.partition(", [")[2].count("#") == 5, joined


def test_fingerprints_tell_edits(spark):
    a = "\n".join(f"line {i} has these few words in it" for i in range(20))
    rows = spark.createDataFrame([(a, a), (a, a.replace("line 17", "row 17")), (a, "nothing alike"), ("", None)], "a string, b string")
    prints = rows.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    same, edited, other, empty = prints.select(
        fingerprints.likeness("a", "b").alias("near"), fingerprints.changed_sections("a", "b").alias("changed")).collect()
    assert (same.near, same.changed, empty.near) == (1.0, [], 1.0)
    assert edited.near > 0.9 and edited.changed == [2] and other.near == 0


def test_fingerprints_line_up_after_an_inserted_word(spark):
    words = [f"word{i}" for i in range(300)]
    texts = spark.createDataFrame([(" ".join(words), " ".join(["new", *words[:150], *words[151:]]))], "a string, b string")
    prints = texts.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    assert prints.select(fingerprints.likeness("a", "b").alias("near")).first().near > 0.9


def test_edits_equal_brute_force_for_ids_far_apart(spark, scratch_dir):
    rng = random.Random(9)
    ids = [-2 ** 63, -5, 0, 1, 2, 3, 2 ** 40, 2 ** 63 - 1, None, None]
    texts = ["", None, "é" * 9, *(" ".join(rng.choices(["one", "two", "drei"], k=n)) for n in (1, 5, 60, 300, 7, 40, 2))]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/far/documents.parquet")
    rows = {(r.doc_id, r.n_chars): r for r in fingerprints.edit_comparison(spark, f"{scratch_dir}/far").collect()}
    assert len(rows) == len(ids)
    prints = {r.edited_sha256: r.edited_fingerprint for r in rows.values()}
    for place, (key, text) in enumerate(zip(ids, texts)):
        text = text or ""
        after = (texts[(place + 1) % 8] or "") if key is not None else ""
        row, quarter = rows[key, len(text)], len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == prints.get(hashlib.sha256(text.encode()).hexdigest(), row.fingerprint)
        if key is not None:
            following = rows[ids[(place + 1) % 8], len(after)]
            near = spark.createDataFrame([(row.fingerprint, following.fingerprint)], "a string, b string")
            assert near.select(fingerprints.likeness("a", "b").alias("n")).first().n == row.near_next


def test_mixture_draws_every_document(docs):
    rows = mixed_sources(docs, repeats=1.5).collect()
    assert len(rows) == docs.count() and min(r.copies for r in rows) >= 1 and max(r.copies for r in rows) <= 2
    weights = {r.source: r.weight for r in rows}
    assert abs(sum(weights.values()) - 1) < 1e-9


def test_archives_round_trip(spark, scratch_dir):
    # Invented pages; two are equal and long enough to be stored once.
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/", long), (2, None, long), (3, "http://b.example/\r\nx", "WARC/1.1\r\n\r\nshort"), (4, "u", None)]
    path = f"{scratch_dir}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc.read_archives(spark, path)
    got = {int(r.record_id): r for r in records.collect()}
    assert {i: bytes(r.payload).decode() for i, r in got.items() if r.payload is not None} == {2: long, 3: rows[2][2], 4: ""}
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", "2", len(long.encode()))
    assert got[1].payload_digest == hashlib.sha1(long.encode()).hexdigest()
    assert [r.record_id for r in records.where("record_type = 'revisit'").collect()] == ["1"]


def test_archives_of_others_and_empty_folders(spark, scratch_dir):
    """A made-up compressed archive: a record about the archive, and a response without a length."""
    def record(kind, media, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {media}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    os.makedirs(f"{scratch_dir}/others")
    with open(f"{scratch_dir}/others/a.warc.gz", "wb") as f:
        f.write(gzip.compress(record("warcinfo", "application/warc-fields", "software: none\r\n")))
        f.write(gzip.compress(record("response", "application/http; msgtype=response", "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi")))
    rows = warc.read_archives(spark, f"{scratch_dir}/others").collect()
    assert [(r.record_type, r.payload_bytes, bytes(r.payload)) for r in rows] == [
        ("warcinfo", 16, b"software: none\r\n"), ("response", 5, b"<p>hi")]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{scratch_dir}/none").collect() == []


def test_main_text_leaves_out_the_rest():
    page = """<html><body><header><h1>Site</h1></header><div id="sidebar">side</div><div class="cookie-notice">ok?</div>
      <main><article><h1>Title &amp; more</h1><p>One&nbsp;two <a href="x">link</a>.<p>Three<script>"</p>"</script>
      <ul><li>a<li>b</ul><form>q</form><section class="comments"><p>c</p></section></article></main><footer>f</footer>"""
    assert html_wrappers.main_text(page, html_wrappers.infer([page])) == "Title & more\nOne two link.\nThree\na\nb"


def pages_of(layout, n, start=0):
    return [f"<html><body><nav>menu</nav><p>Welcome</p>{layout.format(i=i)}<div class='ad'>buy {i}</div></body></html>" for i in range(start, start + n)]


def test_main_text_stays_in_elements_with_doubtful_names():
    pages = pages_of("<div class='content has-sidebar'><article><div class='entry-header'><h1>Title {i}</h1></div><p>Text {i}</p></article></div>", 3)
    assert html_wrappers.main_text(pages[1], html_wrappers.infer(pages)) == "Title 1\nText 1"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_has_heading_and_lead_beside_the_body(tag):
    body = "<div class='body'><p>Long text number {i}, of many words</p><p>and its end {i}, which is as long as that</p></div>"
    pages = pages_of(f"<{tag} class='post'><h1>Title {{i}}</h1><p>Lead {{i}}</p>{body}</{tag}>", 3)
    assert html_wrappers.main_text(pages[1], html_wrappers.infer(pages)) == (
        "Title 1\nLead 1\nLong text number 1, of many words\nand its end 1, which is as long as that")


def test_rare_layouts_of_a_host_have_their_own_region(spark):
    common = pages_of("<div class='story'><p>Story {i} is told here</p><p>to the end {i}</p></div>", 60)
    rare = pages_of("<div class='story'><p>Teaser</p></div><section><p>A rare page {i} has its text here</p><p>and here {i}</p></section>", 2, 60)
    rows = spark.createDataFrame([(i, "http://a.example/", p) for i, p in enumerate(common + rare)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_wrappers.extracted(rows.repartition(5)).collect()}
    assert got[7] == "Story 7 is told here\nto the end 7"
    assert got[61] == "A rare page 61 has its text here\nand here 61"


def test_class_names_do_not_cut_words_or_paragraphs_of_an_article():
    # Invented pages; each has a body class of its own, and one a stray quote.
    pages = [f"""<html><body class="page-{n}"><div>Site</div><p>Welcome</p><article><h1>Motion {n}</h1>
        <p title="5" tall">See the <span class="search-term">word</span> here, {n}</p><div class="notice-of-motion">Moved by {n}</div>
        <p class="search">Found</p><div class="ad-box">Buy {n}</div></article><div>Footer</div></body></html>""" for n in ("one", "two", "three")]
    assert html_wrappers.main_text(pages[1], html_wrappers.infer(pages)) == (
        "Motion two\nSee the word here, two\nMoved by two\nFound")


@pytest.mark.parametrize(("tag", "between"), [("div", "\n"), ("font", " ")])
def test_elements_nested_without_end_keep_all_text_in_order(spark, tag, between):
    words = [f"w{i}" for i in range(5000)]
    unclosed = "<article>" + "".join(f"<{tag}>{w} " for w in words) + "</article>"
    closed = "<article>" + "".join(f"<{tag}>{w} " for w in words[:2500]) + "".join(f"</{tag}> {w}" for w in words[2500:]) + "</article>"
    rows = spark.createDataFrame([(1, "http://a.example/", unclosed), (2, "http://b.example/", closed)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_wrappers.extracted(rows).collect()}
    assert got[1] == between.join(words)
    # The innermost end tag parts no words.
    assert got[2].split() == words


def test_licences_are_read_or_inherited(spark):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/x.py", "code"), ("r/b/COPYING", "All rights reserved."),
             ("r/b/c/y.py", None), ("r/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("q/x", ""), (None, "x")]
    got = {r.path: (r.licence, r.licensed_by) for r in licences.file_licences(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"r/LICENSE": ("MIT", "r/LICENSE"), "r/a/x.py": ("MIT", "r"), "r/b/COPYING": ("proprietary", "r/b/COPYING"),
                   "r/b/c/y.py": ("proprietary", "r/b"), "r/b/z.py": ("Apache-2.0", "r/b/z.py"), "q/x": (None, None)}


def test_licences_differ_by_version_and_variant(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    notices = {
        "GNU General Public License, version 2": "GPL-2.0", "GNU Lesser General Public License, version 3": "LGPL-3.0",
        "GNU Affero General Public License, version 3": "AGPL-3.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Released under the ISC License.": "ISC",
        "BSD 3-Clause License": "BSD-3-Clause", "Mozilla Public License Version 2.0": "MPL-2.0", "# SPDX-License-Identifier: MIT": "MIT",
        "Use of this source code is governed by a BSD-style license.": "BSD-3-Clause", "Our licence fee is due in May.": None,
        "# This is free software under the terms of the GNU General Public\n# License as published by the FSF, version 2.\ncode": "GPL-2.0",
        "Under the terms of the GNU Free Documentation License, Version 1.3": "GFDL-1.3", "Released under the Artistic License.": "Artistic-1.0-Perl",
        "Copyright 2020 Some Body. All rights reserved.": "proprietary", "BSD Zero Clause License": "0BSD",
    }
    files = [(f"n{i}/x", text, licence) for i, (text, licence) in enumerate(notices.items())]
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as f:
            text = f.read()
        # The holder is made up.
        files.append((f"{name}/LICENSE", f"Copyright (c) 2020 Some Body. All rights reserved.\n\n{text}", name[:-4]))
        # Many made-up holders come first.
        holders = "".join(f"Copyright (c) {year} Holder{year} Surname{year} and the Company of {year}\n" for year in range(2000, 2024))
        files.append((f"{name}/many/LICENSE", f"{holders}\n{text}", name[:-4]))
    files.append(("h/x.c", "/*\n" + files[-1][1] + "*/\nint x;", files[-1][2]))
    got = {r.path: r.licence for r in licences.file_licences(spark.createDataFrame(files, "path string, text string, l string")).collect()}
    assert got == {path: licence for path, _, licence in files}


def test_empty_tables(docs):
    none = docs.where("false")
    assert remove_recurring(none).count() == linked_documents(none).count() == mixed_sources(none).count() == 0
    assert quality_votes.rated_quality(none).count() == 0

"""Link documents whose word shingles overlap, with a matrix of tokens and document groups.

A document's tokens are the hashes of its distinct word shingles. Two documents link when
``100 * |common| >= percent * |union|``. A partner of document Q then holds at least ``percent``
hundredths of Q's tokens, and three steps use this bound:

1. *Tokens against the corpus.* Of each document's tokens in hash order, the first third is
   looked up in the whole corpus. If too many of them occur nowhere else, no partner can exist.
2. *Groups.* What remains is partitioned: documents with a common smallest token (under several
   hash orders) are compared with the most typical of them, and those that link form a group. Many
   near copies so become one group through one comparison each, not through all their pairs.
3. *Matrix.* Each group stores the union of its members' tokens. A document is looked up in the
   unions of other groups by its rarest tokens; where the overlap with a whole union reaches the bound,
   that group is opened and its members are compared one by one.

No link between two groups can be missed: it would put the document over the bound for the other
group's union. Links within a group change no component and are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.recurring import Keys, bucket_count, recurring
from tessera.llm.tables import Steps, Stored, read, row_key, saved
from tessera.llm.words import mix, run_hashes, run_starts, slices, word_hashes

#: Hash orders under which documents are grouped by their smallest token.
ORDERS = 4
#: Documents with a common smallest token among which no typical one is sought.
SMALL = 8


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text with fewer words than ``width`` has one shingle, all its words; one without words has
    none.
    """
    words, bounds = word_hashes(texts, lower=True)
    runs = run_hashes(words, width) if len(words) >= width else np.empty(0, np.uint64)
    at = np.flatnonzero(run_starts(bounds, width)) if len(runs) else np.empty(0, np.int64)
    owner, keys = np.searchsorted(bounds, at, "right") - 1, runs[at]
    sizes = np.diff(bounds)
    for size in range(1, width):
        short = np.flatnonzero(sizes == size)
        if len(short):
            owner = np.concatenate([owner, short])
            keys = np.concatenate([keys, run_hashes(words, size)[bounds[short]]])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    if len(keys):
        new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
        owner, keys = owner[new], keys[new]
    return keys, np.searchsorted(owner, np.arange(len(sizes) + 1))


def linked_documents(
    docs: DataFrame, column: str = "text", key: str = "doc_id", width: int = 5, percent: int = 75
) -> DataFrame:
    """``(row_key, <key>, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``key`` that links reach, the row's own included. Words are
    compared without regard to the case of A-Z. A text without words, or null, links with
    nothing. Rows that repeat are separate documents with equal ids; a row without an id takes
    part, and its component is null only if no linked row has an id. ``row_key`` is
    :func:`row_key` of the id and the text. Other columns are not read.
    """
    texts = docs.select(row_key(key, column).alias("row_key"), F.col(key).cast("long").alias("id"),
                        F.col(column).alias("words_of"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words_of"):
            tokens, bounds = shingle_sets(part.column("words_of"), width)
            sums = [np.add.reduceat(np.append(mix(tokens, salt), np.uint64(0)), bounds[:-1]).astype(np.int64)
                    for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("id"), pa.array(np.diff(bounds)), *map(pa.array, sums)],
                ["row_key", "id", "n_shingles", "set_a", "set_b"],
            )

    same_set = ["n_shingles", "set_a", "set_b"]
    every = saved(
        texts.mapInArrow(describe, "row_key long, id long, n_shingles long, set_a long, set_b long"), "shingles"
    )
    # One representative for each distinct set; its id stands for all of them.
    sets = every.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("id").alias("id"), F.min("row_key").alias("row_key"), F.count("*").alias("copies"))

    def text_tokens(part: pa.RecordBatch) -> Keys:
        return _looked_up(*shingle_sets(part.column("words_of"), width))

    def set_tokens(part: pa.RecordBatch) -> Keys:
        tokens = part.column("tokens")
        bounds = tokens.offsets.to_numpy().astype(np.int64)
        return _looked_up(tokens.flatten().to_numpy().view(np.uint64), bounds - bounds[0])

    # A match shows only if it is in the first third of both documents. What one lacks of the other may all come
    # before it there: of the document itself at most (100 - percent) hundredths, of a partner up to
    # size * 100 / percent tokens long all that exceed the size. Up to two thirds, no match need show.
    enough = (f"coalesce(seen, 0) >= least((size + 2) DIV 3 - (size * {100 - percent}) DIV 100, "
              f"ceil(size * {3 * percent - 200} / {3 * percent}))")
    kept = "inner" if 3 * percent > 200 else "left"
    buckets = bucket_count(texts, "words_of")

    def partnered(found: DataFrame) -> DataFrame:
        return found.groupBy("row_key").agg((F.sum(F.octet_length("at")) / 4).alias("seen")).hint("shuffle_hash")

    found = partnered(recurring(texts, "words_of", text_tokens, buckets))
    possible = sets.withColumnRenamed("n_shingles", "size").join(found, "row_key", kept).where(enough).select(
        "row_key", F.coalesce("id", "row_key").alias("id"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words_of"):
            tokens, bounds = shingle_sets(part.column("words_of"), width)
            least = [pa.array(np.minimum.reduceat(mix(tokens, 10 + n), bounds[:-1]).astype(np.int64))
                     for n in range(ORDERS)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(bounds.astype(np.int32), tokens.astype(np.int64)),
                 pa.array(np.diff(bounds)), *least],
                ["id", "tokens", "size", *(f"least_{n}" for n in range(ORDERS))],
            )

    wanted = texts.drop("id").join(possible.hint("shuffle_hash"), "row_key").dropDuplicates(["row_key"])
    tokenised = Stored(wanted.select("id", "words_of").mapInArrow(
        tokenise, "id long, tokens array<long>, size long, " + ", ".join(f"least_{n} long" for n in range(ORDERS))
    ), "tokens")
    # Once more among distinct sets, where exact copies no longer count as company.
    found = partnered(recurring(tokenised.rows.selectExpr("id AS row_key", "tokens"), "tokens", set_tokens, buckets))
    members = Stored(
        tokenised.rows.join(found.withColumnRenamed("row_key", "id"), "id", kept).where(enough).drop("seen"), "tokens")
    tokenised.remove()
    steps = Steps()
    links = steps.saved(_links_to_typical(members.rows, percent, steps), "links")
    grouped = members.rows.join(components(links), "id", "left").select(
        "id", "tokens", "size", F.coalesce("component", "id").alias("group"))
    grouped = steps.saved(grouped, "groups")
    members.remove()
    links = links.union(_links_between_groups(grouped, percent, steps))

    reached = components(links)
    steps.remove()
    of_set = sets.select(*same_set, "id", F.coalesce("id", "row_key").alias("node")).join(
        reached, F.col("node") == reached["id"], "left"
    ).select(*same_set, F.coalesce("component", "node").alias("root"), sets["id"])
    smallest = of_set.groupBy("root").agg(F.min("id").alias("component_id"))
    result = of_set.join(smallest, "root").select(*same_set, "component_id")
    return every.join(result, same_set, "left").select(
        "row_key", F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def _looked_up(tokens: np.ndarray, bounds: np.ndarray) -> Keys:
    """The first third of each set's tokens, rounded up."""
    counts = (np.diff(bounds) + 2) // 3
    first = bounds[:-1] - np.cumsum(counts) + counts
    return Keys(counts, tokens[np.repeat(first, counts) + np.arange(counts.sum())], np.zeros(counts.sum(), np.int64))


def _enough(common: str, size_a: str, size_b: str, percent: int) -> str:
    return f"100 * {common} >= {percent} * ({size_a} + {size_b} - {common})"


def _compared(pairs: DataFrame, percent: int) -> DataFrame:
    """Links among pairs ``(a, b, tokens_a, tokens_b)``."""
    sized = pairs.withColumn("common", F.size(F.array_intersect("tokens_a", "tokens_b")))
    return sized.where(_enough("common", "size(tokens_a)", "size(tokens_b)", percent)).select("a", "b")


def _links_to_typical(members: DataFrame, percent: int, steps: Steps) -> DataFrame:
    """Compare each document with the most typical one that has the same smallest token and about its size.

    Typical is whose tokens most documents of that company hold: the text that near copies were made from, if it
    is there, so that one comparison links a copy even where the copies differ among themselves. Company
    of up to ``SMALL`` documents is compared with any of them, as few pairs are left for the matrix then.
    """
    keyed = members.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(n), f"least_{n}", F.floor(5 * F.log("size") + n / ORDERS)) for n in range(ORDERS)])).alias("company"))
    keyed = steps.saved(keyed, "company")
    sizes = keyed.groupBy("company").agg(F.count("*").alias("n"), F.min("id").alias("b")).where("n > 1")
    large = keyed.join(sizes.where(f"n > {SMALL}").select("company"), "company")
    tokens = large.join(members.select("id", "tokens"), "id").select("company", "id", F.explode("tokens").alias("token"))
    held = tokens.groupBy("company", "token").agg(F.count("*").alias("n")).where("n > 1")
    typical = tokens.join(held, ["company", "token"]).groupBy("company", "id").agg(F.sum("n").alias("held"))
    heads = typical.groupBy("company").agg(F.max_by("id", F.struct("held", -F.col("id"))).alias("b"))
    heads = heads.union(sizes.where(f"n <= {SMALL}").select("company", "b"))
    pairs = keyed.join(heads, "company").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    return _compared(
        pairs.join(members.selectExpr("id AS b", "tokens AS tokens_b"), "b")
        .join(members.selectExpr("id AS a", "tokens AS tokens_a"), "a"), percent)


def _links_between_groups(members: DataFrame, percent: int, steps: Steps) -> DataFrame:
    """Look documents up in the token unions of other groups and open those over the bound.

    The smaller document of a linked pair finds the larger, so a document only looks for members of
    its own size or more. A group keeps one union for each band of document sizes, which makes the
    bound for a document of size q and members of at least size s tight:
    percent * (q + s) / (100 + percent).

    All documents order their tokens by how many unions hold them, the rarest first. The first token that two
    linked ones share is followed by all others they share, so it stands early in both. Only such
    early tokens are looked up, and only among the early tokens of a union: near copies that do not link differ in
    more tokens than that, so what they have in common does not bring them together.
    """
    members = members.withColumn("band", F.expr("CAST(50 * ln(size) AS INT)"))
    tokens = members.select("id", "size", "group", "band", F.explode("tokens").alias("token"))
    unions = tokens.select("token", "group", "band").distinct()
    shared = unions.groupBy("token").agg(
        F.count("*").alias("unions"), (F.min("group") < F.max("group")).alias("shared")).where("shared")
    matrix = steps.saved(unions.join(shared, "token"), "matrix")
    # Tokens of one group only come first in a document's order, so they need no rows here.
    known = steps.saved(tokens.join(matrix.select("token", "unions").distinct(), "token"), "known")
    # How many tokens stand before this one, less the document's size: below zero by all that follow.
    early = known.withColumn("ahead", F.expr(
        "row_number() OVER (PARTITION BY id ORDER BY unions, token) - count(*) OVER (PARTITION BY id) - 1")).where(
        f"-ahead >= ceil({percent} * size / 100)")
    needed = f"ceil({percent} * (size + greatest(size, least)) / {100 + percent})"
    sizes = members.groupBy("group", "band").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    others = early.groupBy("token", "group", "band").agg(F.min("ahead").alias("earliest")).join(
        sizes, ["group", "band"]).withColumnRenamed("group", "other")
    probes = early.where(f"-ahead >= ceil({2 * percent} * size / {100 + percent})").select("id", "group", "size", "token", "ahead")
    opened = steps.saved(probes.join(others, "token").where(
        f"group <> other AND most >= size AND 100 * size >= {percent} * least AND -greatest(ahead, earliest) >= {needed}"
    ).select("id", "size", "other", "band", "least").distinct(), "candidates")
    overlap = opened.join(known.select("id", "token"), "id").join(
        matrix.selectExpr("token", "group AS other", "band"), ["token", "other", "band"])
    opened = steps.saved(overlap.groupBy("id", "size", "other", "band", "least").agg(F.count("*").alias("common")).where(
        f"common >= {needed}"), "opened")
    mine = members.selectExpr("id AS a", "tokens AS tokens_a")
    theirs = members.selectExpr("id AS b", "tokens AS tokens_b", "size AS size_b", "group AS other", "band")
    pairs = opened.selectExpr("id AS a", "size", "other", "band").join(theirs, ["other", "band"]).where(
        f"size_b >= size AND 100 * size >= {percent} * size_b").join(mine, "a")
    return _compared(pairs.select("a", "b", "tokens_a", "tokens_b"), percent)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: distinct five-word shingles and the smallest id of its near-duplicate group
    (``doc_id, n_shingles, component_id``)."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return linked_documents(docs).select("doc_id", "n_shingles", "component_id")

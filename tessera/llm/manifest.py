"""Merkle manifest of a dataset: one root that covers every row, and a proof for each row.

Rows are leaves. Each group of rows (a source, say) has a tree over its rows in the order of their
ids, and the groups' roots have a tree over them in the order of the groups' names. Who holds the
root can check any row with a few digests, without the other rows.

A row finds its place without sorting the rows. The ids of each group form a bitmap, kept as its
non-zero 64-bit words, and a directory counts the ids before each word; the rank of an id is that
count plus the bits below its own. Nodes are then gathered by place in arrays of at most
``ARITY ** LEVELS`` slots, which a single step reduces by several levels.

Row texts are read once, where their digests are made. Everything after that handles digests only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, saved
from tessera.operators.ranking import global_rank, running_total

#: Nodes of one run, which become one node of the next level.
ARITY = 3
#: Levels that one shuffle reduces.
LEVELS = 4
_POWERS = "array(" + ", ".join(f"{ARITY ** i}L" for i in range(40)) + ")"


def digest(*values: str) -> Column:
    """SHA-256, in lower-case hex, of SQL ``values`` that can be told apart in it.

    Each value is written as its UTF-8 byte count, a colon and the value; a null as ``-``.
    """
    parts = [f"coalesce(concat(octet_length(CAST({v} AS STRING)), ':', CAST({v} AS STRING)), '-')" for v in values]
    return F.expr(f"sha2(concat({', '.join(parts)}), 256)")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, key``) with ``place``, the rank of the key in its tree from 0, and ``size``,
    the number of distinct keys of the tree."""
    split = leaves.selectExpr(
        "*", f"coalesce(key >> 15, {-2 ** 48 - 1}) AS block", "CAST(coalesce((key >> 6) & 511, 0) AS INT) AS word",
        "CAST(coalesce(key & 63, 0) AS INT) AS bit")
    words = split.groupBy("tree", "block", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    blocks = words.groupBy("tree", "block").agg(F.expr("sum(bit_count(bits))").alias("n"))
    before = running_total(blocks, [F.col("tree"), F.col("block")], F.col("n"), "upto").selectExpr(
        "tree", "block", "upto - n AS before", "n")
    trees = before.groupBy("tree").agg(F.min("before").alias("start"), F.sum("n").alias("size"))
    directory = words.join(before.join(trees, "tree"), ["tree", "block"]).selectExpr(
        "tree", "block", "word", "bits", "size",
        "before - start + coalesce(sum(bit_count(bits)) OVER (PARTITION BY tree, block ORDER BY word"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    return split.join(directory, ["tree", "block", "word"]).withColumn(
        "place", F.expr("before + bit_count(bits & ~shiftleft(-1L, bit))")).drop(
        "block", "word", "bit", "bits", "before")


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """Tables of slot arrays from the leaves of each tree up to its root.

    ``nodes`` has ``tree, place, size, digest``. Every table has a row per array: ``tree``, its own
    ``place``, the ``levels`` of digests within it, how many levels it reduces (``steps``) and how
    many are ``left`` above it.
    """
    nodes = nodes.selectExpr(
        "tree", "place", "digest", f"size(filter({_POWERS}, p -> p < size)) AS height")
    runs = (f"transform(sequence(0, (size(l) - 1) DIV {ARITY}), i -> "
            f"sha2(array_join(slice(l, CAST({ARITY} * i + 1 AS INT), {ARITY}), ''), 256))")
    tables = []
    while True:
        arrays = nodes.withColumn("steps", F.least(F.lit(LEVELS), "height")).groupBy(
            "tree", F.expr(f"place DIV {_POWERS}[steps]").alias("place"), "steps", (F.col("height") - F.col("steps")).alias("left"),
        ).agg(F.expr("transform(array_sort(collect_list(struct(place AS p, digest AS d))), s -> s.d)").alias("slots"))
        tables.append(saved(arrays.selectExpr(
            "tree", "place", "steps", "left",
            f"aggregate(slice(sequence(1, {LEVELS}), 1, steps), array(slots), (done, _) -> "
            f"concat(done, transform(array(element_at(done, -1)), l -> {runs}))) AS levels"), "manifest_levels"))
        if not tables[-1].agg(F.max("left")).first()[0]:
            return tables
        nodes = tables[-1].selectExpr("tree", "place", "levels[steps][0] AS digest", "left AS height")


def _above(child: str, array: str) -> str:
    """SQL for the siblings on the way from place ``child`` to the top of an ``array`` of slots."""
    spot = f"({child} - {array}.place * {_POWERS}[{array}.steps])"
    run = f"slice({array}.levels[j], CAST({spot} DIV {_POWERS}[j + 1] * {ARITY} + 1 AS INT), {ARITY})"
    mine = f"CAST({spot} DIV {_POWERS}[j] % {ARITY} AS INT)"
    return (f"transform(slice(sequence(0, {LEVELS - 1}), 1, {array}.steps), j -> named_struct("
            f"'before', array_join(slice({run}, 1, {mine}), ''), 'after', array_join(slice({run}, {mine} + 2, {ARITY}), '')))")


def _with_paths(nodes: DataFrame, tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with the path from each one upwards, and what ``tops`` tells about its tree.

    ``tops`` has ``tree``, the ``path`` that leads on from the tree's root, and other columns.
    """
    more = [c for c in tops.columns if c not in ("tree", "path")]
    upper = tables[-1].join(tops, "tree")
    for table in [*tables[-2::-1], None]:
        lower = nodes.withColumn("left", F.expr(f"size(filter({_POWERS}, p -> p < size))")) if table is None else table
        found = lower.alias("a").join(upper.alias("b"), F.expr(
            f"a.tree = b.tree AND a.place DIV {_POWERS}[least({LEVELS}, a.left)] = b.place"))
        upper = found.selectExpr("a.*", f"concat({_above('a.place', 'b')}, b.path) AS path", *[f"b.{c}" for c in more])
    return upper.drop("left")


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` of their group, ``root`` of all groups, and ``path``.

    ``key`` is an integer, ``leaf`` the digest of a row. ``path`` lists, from the leaf up to the root,
    the digests ``before`` and ``after`` a node in its run. A null group comes before the others, a null
    key before the other keys of its group. Rows that share group and key share a place, whose
    leaf is the smallest of their digests; only rows with this digest can be proved. The new columns
    replace columns of the same names. Without rows there is no root.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    packed = saved(rows.select(
        F.struct(*kept).alias("row"), F.expr(f"coalesce(concat('=', CAST(`{group}` AS STRING)), '')").alias("tree"),
        F.col(key).cast("long").alias("key"), F.col(leaf).alias("digest")), "manifest_leaves")
    leaves = saved(_placed(packed).drop("key"), "manifest_places")
    trees = _reduced(leaves.groupBy("tree", "place", "size").agg(F.min("digest").alias("digest")))
    subroots = trees[-1].selectExpr("tree", "levels[steps][0] AS digest")

    # The groups' roots are the leaves of one more tree.
    ranked = global_rank(subroots, [F.col("tree")]).selectExpr("tree AS name", "'' AS tree", "rank - 1 AS place", "digest")
    groups = saved(ranked.crossJoin(F.broadcast(ranked.agg(F.count("*").alias("size")))), "manifest_groups")
    top = _reduced(groups)
    roots = top[-1].selectExpr(
        "tree", "levels[steps][0] AS root", "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>) AS path")
    tops = _with_paths(groups, top, roots).selectExpr("name AS tree", "digest AS subroot", "root", "path")
    return _with_paths(leaves, trees, tops).select("row.*", "subroot", "root", "path")


def folded(leaf: str = "leaf", path: str = "path") -> Column:
    """The root that a leaf's digest and its ``path`` lead to."""
    return F.expr(f"aggregate({path}, {leaf}, (node, p) -> sha2(concat(p.before, node, p.after), 256))")


def proof_digest(path: str = "path") -> Column:
    """One digest of all siblings on a ``path``, from the leaf up and from left to right."""
    return F.expr(f"sha2(array_join(transform({path}, p -> concat(p.before, p.after)), ''), 256)")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of ``documents``, and an audit that must find every changed text.

    The audit takes each document's text as it is, or, for documents whose id has an even CRC-32, without
    its line breaks, and folds its digest up to a root. ``verified`` tells whether that is the
    manifest's root: it is false exactly for texts that the loss of line breaks changed.
    """
    changed = "IF(crc32(CAST(doc_id AS STRING)) % 2 = 0, translate(text, '\\n', ''), text)"
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        digest("doc_id", "source", "lang", "n_chars", changed).alias("audited"))
    return manifest(docs).select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), folded("audited").alias("folded_root"),
    ).withColumn("verified", F.expr("folded_root = root"))

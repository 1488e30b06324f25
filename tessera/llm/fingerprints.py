"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches show edits.

The leaves are phrases. A phrase ends at a word whose hash is a multiple of ``PHRASE``, so it has that many words
on average, and an inserted or deleted word changes only the phrase around it. A paragraph (one line) lists its
phrases, a section (``SECTION`` paragraphs) is hashed from its paragraphs, and the root from the sections and the text.
The fingerprint is text, ``root/section:leaf-leaf,leaf/section:...``: paragraphs are parted by commas.
All of it is computed by Spark SQL functions within each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read
from tessera.operators.ranking import global_rank

PHRASE = 4
SECTION = 8
_LEAF = 8


def fingerprint(text: str) -> Column:
    """Fingerprint of the text that the SQL expression ``text`` gives; null counts as empty."""
    whole = f"coalesce({text}, '')"
    words = r"transform(array(regexp_extract_all(l, '\\S+\\s*|\\s+', 0)), w -> struct(w, "
    ends = f"filter(sequence(1, size(w)), i -> i = size(w) OR xxhash64(rtrim(w[i - 1])) % {PHRASE} = 0) AS ends))"
    phrase = "array_join(slice(v.w, coalesce(get(v.ends, i - 1), 0) + 1, e - coalesce(get(v.ends, i - 1), 0)), '')"
    paragraph = (f"IF(l = '', '', transform({words}{ends}, v -> array_join(transform(v.ends, (e, i) -> "
                 f"substr(md5({phrase}), 1, {_LEAF})), '-'))[0])")
    section = f"array_join(slice(p, k * {SECTION} + 1, {SECTION}), ',')"
    sections = (f"transform(sequence(0, (size(p) - 1) DIV {SECTION}), k -> transform(array({section}), "
                f"s -> concat(substr(md5(s), 1, {_LEAF}), ':', s))[0])")
    tree = rf"transform(array(transform(split({whole}, '\n'), l -> {paragraph})), p -> array_join({sections}, '/'))[0]"
    return F.expr(f"transform(array({tree}), t -> concat(md5(concat(md5({whole}), t)), '/', t))[0]")


def _leaves(mark: str) -> str:
    return f"array_distinct(filter(split(regexp_replace(substr({mark}, 34), '[0-9a-f]{{{_LEAF}}}:', ''), '[/,-]'), x -> x <> ''))"


def likeness(a: str, b: str) -> Column:
    """Share of phrases, 0 to 1, that two fingerprint columns have in common (Dice coefficient)."""
    common = f"transform(array(struct({_leaves(a)} AS a, {_leaves(b)} AS b)), v -> "
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D WHEN {a} IS NULL OR {b} IS NULL THEN 0D ELSE coalesce({common}"
                  "2D * size(array_intersect(v.a, v.b)) / nullif(size(v.a) + size(v.b), 0))[0], 0D) END")


def changed_sections(a: str, b: str) -> Column:
    """Numbers, from 0, of the sections whose branches differ between two fingerprint columns."""
    return F.expr(f"""transform(array(struct(slice(split({a}, '/'), 2, length({a})) AS a, slice(split({b}, '/'), 2, length({b})) AS b)),
        v -> filter(sequence(0, greatest(size(v.a), size(v.b)) - 1), i -> NOT get(v.a, i) <=> get(v.b, i)))[0]""")


def neighbours(ids: DataFrame, key: str) -> DataFrame:
    """``ids``, one row for each ``key``, with ``before``: the row whose key is the next smaller one, or the
    largest for the smallest key.

    Places in the order of the keys come from ranges of rows, so the keys may lie any distance apart.
    """
    ranked = global_rank(ids, [F.col(key)])
    last = ranked.agg(F.max("rank")).first()[0] or 1
    return ranked.join(ranked.select(
        F.expr(f"rank % {last} + 1 AS rank"), F.struct(*ids.columns).alias("before")), "rank").drop("rank")


def edit_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness.

    The edit replaces the last quarter of the text by the start of the next document by id (the
    first after the last). ``near_edited`` and ``near_next`` compare the fingerprint with that of
    the edited text and of the next document. A null text counts as empty; of rows that share an
    id, others take from the one that starts with the smallest text; a row without an id has no next.

    Whole texts are shuffled once. The document before gets only the start that it takes and the fingerprint.
    """
    docs = read(spark, folder, "documents").selectExpr("doc_id", "coalesce(text, '') AS text")
    known = docs.where("doc_id IS NOT NULL")
    takes = known.groupBy("doc_id").agg(F.max(F.expr("length(text) DIV 4")).alias("takes"))
    given = known.join(neighbours(takes, "doc_id").select("doc_id", "before"), "doc_id").select(
        F.col("before.doc_id").alias("doc_id"), F.struct(
            F.expr("substr(text, 1, CAST(before.takes AS INT))").alias("start"), fingerprint("text").alias("fingerprint"),
        ).alias("next")).groupBy("doc_id").agg(F.min("next").alias("next"))
    alone = docs.where("doc_id IS NULL").withColumn("next", F.lit(None).cast(given.schema["next"].dataType))
    pairs = known.join(given, "doc_id").union(alone).withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.expr("concat(substr(text, 1, CAST(n_chars - n_chars DIV 4 AS INT)),"
                         " substr(coalesce(next.start, ''), 1, CAST(n_chars DIV 4 AS INT)))"))
    prints = pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"), F.col("next.fingerprint").alias("next_fingerprint"))
    return prints.withColumns({
        "near_edited": likeness("fingerprint", "edited_fingerprint"),
        "near_next": likeness("fingerprint", "next_fingerprint"),
    }).drop("next_fingerprint")

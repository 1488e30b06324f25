"""Quality filtering by weak supervision: rules vote or abstain, and a label model weighs them.

Each rule looks at one statistic of a text and votes *good* (1), *bad* (-1) or abstains (0). No rule
decides alone. Expectation-maximisation estimates from the votes of the whole corpus how often each
rule is right about good and about bad texts; a document's posterior probability of being good
follows from its votes and these accuracies. Everything is a Spark SQL expression: statistics are
computed within each row, votes are counted per distinct combination (at most three to the power of
the number of rules), and the estimation runs over those counts in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, saved

WINDOW = 8
ROUNDS = 25
#: A rule objects to one good text in a hundred at most; without this bound, a fault that only one
#: rule sees would pass for that rule's error. Most rules find nothing wrong with a bad text, which
#: tends to have one fault; how many is where the estimation starts.
RIGHT_ON_GOOD = 0.99
MISSED_BAD = 0.7
#: A rule that finds fewer bad texts than this leaves out would have no say.
MOST_MISSED = 0.9

#: Rule: statistic, votes good up to here, votes bad from here; between them it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.05, 0.3),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.6),
    "capitals": ("n_capitals / word_chars", 0.2, 0.5),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.3),
    "few_distinct_words": ("1 - n_distinct_words / n_words", 0.75, 0.9),
    "short_text": ("20 / n_words", 0.5, 1.0001),
    "word_length": ("abs(word_chars / n_words - 6.5)", 4.0, 8.0),
}


def _without(text: str, characters: str) -> str:
    """SQL for how many of ``characters`` a text holds."""
    return f"length({text}) - length(translate({text}, '{characters}', ''))"


def text_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the struct ``stats`` of counts that the rules look at.

    A null text counts as an empty one. A word is a run of characters other than ASCII white
    space. ``n_repeat_words`` are words in runs of ``WINDOW`` words that occur twice or more in
    the text; runs are compared by 64-bit hash and sorted, never pair by pair.
    """
    text = f"coalesce(`{column}`, '')"
    words = rf"filter(split({text}, '[\\x20\\x09-\\x0D]+'), w -> w <> '')"
    # transform(array(x), v -> ...)[0] computes x once and names it v.
    doubled = "transform(sequence(0, size({h}) - 1 - {step}), i -> xxhash64({h}[i], {h}[i + {step}]))"
    runs = "h"
    for step in (1, 2, 4):
        inner = doubled.format(h="g", step=step)
        runs = f"transform(array({runs}), g -> {inner})[0]"
    spots = "array_sort(transform(r, (x, i) -> struct(x AS x, i AS i)))"
    again = ("array_sort(transform(filter(s, (v, i) -> v.x = get(s, i - 1).x OR v.x = get(s, i + 1).x), v -> v.i))")
    covered = f"aggregate(transform(p, (v, i) -> least({WINDOW}, coalesce(get(p, i + 1) - v, {WINDOW}))), 0, (a, b) -> a + b)"
    repeats = (
        f"CASE WHEN size(w) <= {WINDOW} THEN 0 ELSE transform(array({runs.replace('h)', 'transform(w, x -> xxhash64(x)))', 1)}), r -> "
        f"CASE WHEN size(array_distinct(r)) = size(r) THEN 0 ELSE "
        f"transform(array({spots}), s -> transform(array({again}), p -> {covered})[0])[0] END)[0] END"
    )
    lines = rf"filter(split({text}, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"
    stats = f"""transform(array({words}), w -> named_struct(
        'n_words', CAST(size(w) AS BIGINT),
        'n_distinct_words', CAST(size(array_distinct(w)) AS BIGINT),
        'n_repeat_words', CAST({repeats} AS BIGINT)))[0]"""
    counts = f"""transform(array({lines}), l -> named_struct(
        'n_lines', CAST(size(l) AS BIGINT),
        'n_dup_lines', CAST(size(l) - size(array_distinct(l)) AS BIGINT)))[0]"""
    spaces = r" \t\n\u000B\u000C\r"
    return docs.withColumns({"_words": F.expr(stats), "_lines": F.expr(counts)}).withColumn("stats", F.expr(f"""
        named_struct(
            'n_words', _words.n_words, 'n_distinct_words', _words.n_distinct_words,
            'n_repeat_words', _words.n_repeat_words, 'n_lines', _lines.n_lines, 'n_dup_lines', _lines.n_dup_lines,
            'word_chars', CAST(length(translate({text}, '{spaces}', '')) AS BIGINT),
            'n_symbols', CAST({_without(text, '#*$%&|<>')} AS BIGINT),
            'n_capitals', CAST({_without(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')} AS BIGINT),
            'n_exclamations', CAST({_without(text, '!')} AS BIGINT))""")).drop("_words", "_lines")


def votes(stats: str = "stats") -> Column:
    """Array of votes, one per rule, from the struct of statistics; all abstain without words."""
    out = []
    for value, good, bad in RULES.values():
        out.append(f"CASE WHEN s.n_words = 0 THEN 0 WHEN v <= {good} THEN 1 WHEN v >= {bad} THEN -1 ELSE 0 END".replace(
            "v ", f"({_of_struct(value)}) "))
    return F.expr(f"transform(array({stats}), s -> array({', '.join(out)}))[0]")


def _of_struct(value: str) -> str:
    for name in ("n_words", "n_symbols", "n_repeat_words", "n_dup_lines", "n_lines", "n_capitals", "word_chars",
                 "n_exclamations", "n_distinct_words"):
        value = value.replace(name, f"s.{name}")
    return value


def label_model(voted: DataFrame) -> DataFrame:
    """One row ``model``: the share of good texts and, per rule, how often it says good about good
    and about bad texts when it votes. ``voted`` has the column ``votes``.

    The starting values also fix which of the two classes is the good one.
    Pseudo-counts keep rules that never vote, or always agree, away from certainty.
    """
    k = len(RULES)
    start = ", ".join([f"named_struct('good', {RIGHT_ON_GOOD}D, 'bad', {MISSED_BAD}D)"] * k)
    posterior = _posterior("m", "p.votes")
    rated = f"transform(seen, p -> named_struct('votes', p.votes, 'g', p.n * {posterior}, 'b', p.n * (1 - {posterior})))"

    def total(value: str) -> str:
        return f"aggregate(e, 0D, (t, p) -> t + {value})"

    def share(side: str, prior: float) -> str:
        yes = total(f"IF(p.votes[j] = 1, p.{side}, 0D)")
        all_votes = total(f"IF(p.votes[j] <> 0, p.{side}, 0D)")
        return f"({yes} + {10 * prior}) / ({all_votes} + 10)"

    step = f"""transform(array({rated}), e -> named_struct(
        'good', ({total('p.g')} + 8) / ({total('p.g + p.b')} + 10),
        'rules', transform(sequence(0, {k - 1}), j -> named_struct(
            'good', greatest({RIGHT_ON_GOOD}D, {share('g', RIGHT_ON_GOOD)}), 'bad', least({MOST_MISSED}D, {share('b', MISSED_BAD)})))))[0]"""
    seen = voted.groupBy("votes").agg(F.count("*").alias("n")).agg(
        F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("seen"))
    return seen.select(F.expr(
        f"aggregate(sequence(1, {ROUNDS}), named_struct('good', 0.8D, 'rules', array({start})), (m, _) -> {step})"
    ).alias("model"))


def _posterior(model: str, voted: str) -> str:
    """SQL for the probability that a text with these votes is good."""
    odds = (f"aggregate(zip_with({voted}, {model}.rules, (v, r) -> CASE v WHEN 1 THEN ln(r.good / r.bad)"
            f" WHEN -1 THEN ln((1 - r.good) / (1 - r.bad)) ELSE 0D END), 0D, (t, x) -> t + x)")
    return f"(1 / (1 + exp(-(ln({model}.good / (1 - {model}.good)) + {odds}))))"


def rated_quality(docs: DataFrame, column: str = "text", at_least: float = 0.5) -> DataFrame:
    """``docs`` with ``stats``, ``votes``, ``quality`` (posterior probability), ``base_failed`` and
    ``kept``.

    ``base_failed`` marks texts under 20 words, or with more than 30 % of words in repeated runs;
    they are never kept. Null and empty texts fail so. The new columns replace columns of the same
    names.
    """
    new = ["stats", "votes", "quality", "base_failed", "kept"]
    return judged(text_statistics(docs.drop(*new), column), at_least)


def judged(measured: DataFrame, at_least: float = 0.5) -> DataFrame:
    """Votes and verdicts for rows that have the struct ``stats``, as :func:`rated_quality` adds them.

    The rows are written once, as the label model needs all votes before the first verdict.
    """
    failed = F.expr("stats.n_words < 20 OR 100 * stats.n_repeat_words > 30 * stats.n_words")
    rated = saved(measured.withColumns({"votes": votes(), "base_failed": failed}), "quality")
    # What fails outright needs no vote, and would only teach the model that lack of that fault is merit.
    model = label_model(rated.where("NOT base_failed")).withColumnRenamed("model", "_label_model")
    rated = rated.crossJoin(F.broadcast(model)).withColumn("quality", F.expr(_posterior("_label_model", "votes")))
    return rated.drop("_label_model").withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= at_least))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its word, symbol and repetition counts, whether it fails the base rules, and
    whether it is kept, with the posterior probability of good quality."""
    measured = text_statistics(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return judged(measured).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", "base_failed", "kept", "quality")

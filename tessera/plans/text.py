"""Text statistics over the corpus lines (``book_lines``: ``work_id, line_no, line``).

Two tokenizers are offered: white-space runs (Unicode aware) with the wide punctuation set
deleted, and single-space splitting of trimmed lines with the narrow set deleted. Words keep
their case and byte form; a token made only of punctuation becomes the empty word and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import formatting, text as textfn
from tessera.operators.ranking import count_by, frequency_order, global_rank, top_k
from tessera.operators.sampling import (
    audit_from_marks,
    mark_stratified,
    sample_totals as totals_of,
    sample_uniform,
    stratum_fractions as fractions_of,
)
from tessera.operators.sequences import consecutive
from tessera.operators.stats import distribution
from tessera.operators.tokenize import extract_words, tokenize, with_length
from tessera.operators.tokenize import long_words as long_word_occurrences
from tessera.session import table_path, work_path
from tessera.sources import records
from tessera.sources import text as textio
from tessera.sources.tables import BOOK_LINES, book_lines

DEFAULT_SEED = 42
LINE_FRACTION = 0.5
TOP_K = 100
LONGER_THAN = 16
# Lines of a book that are put in order together.
RUN_LINES = 4096
LINE_ID = ["work_id", "line_no"]
OCCURRENCE_ID = ["work_id", "line_no", "pos"]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return book_lines(spark, folder)


def words(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word occurrences ``(work_id, line_no, pos, word)``."""
    return extract_words(lines(spark, folder))


def ranked(counts: DataFrame) -> DataFrame:
    """All words with dense ranks by count descending, ties by word (distributed)."""
    return global_rank(counts, frequency_order("n", "word")).select("rank", "word", "n")


def text_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the corpus, blank lines included."""
    return lines(spark, folder).agg(F.count(F.lit(1)).alias("n_lines"))


def raw_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every white-space token as it is."""
    return count_by(tokenize(lines(spark, folder)), "word")


def clean_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every token after deleting the 32 punctuation characters."""
    return count_by(words(spark, folder), "word")


def sorted_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaned words ranked by frequency."""
    return ranked(clean_word_count(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent cleaned words."""
    return top_k(clean_word_count(spark, folder), "word", k)


def space_words(spark: SparkSession, folder: str, clean: bool) -> DataFrame:
    toks = tokenize(lines(spark, folder), mode="space")
    if clean:
        toks = toks.withColumn("word", textfn.strip_punctuation(F.col("word"), narrow=True))
    return toks


def space_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of single-space tokens of trimmed lines, empty tokens included."""
    return count_by(space_words(spark, folder, clean=False), "word")


def space_clean_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of single-space tokens after deleting the 15 narrow punctuation characters."""
    return count_by(space_words(spark, folder, clean=True), "word")


def space_sorted_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space, narrowly cleaned words ranked by frequency."""
    return ranked(space_clean_word_count(spark, folder))


def text_line_sample(
    spark: SparkSession, folder: str, fraction: float = LINE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Seeded uniform sample of lines decided by ``(work_id, line_no)``, blank lines included."""
    return sample_uniform(lines(spark, folder), fraction, seed, LINE_ID)


def sampled_word_count(
    spark: SparkSession, folder: str, fraction: float = LINE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cleaned word frequencies over the sampled lines (not scaled up), ranked."""
    kept = text_line_sample(spark, folder, fraction, seed)
    return ranked(count_by(extract_words(kept), "word"))


def word_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned word occurrence with its position."""
    return words(spark, folder)


def word_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and share per word length in code points."""
    return distribution(with_length(words(spark, folder)), "word_length")


def long_words(spark: SparkSession, folder: str, longer_than: int = LONGER_THAN) -> DataFrame:
    """Occurrences of cleaned words longer than ``longer_than`` code points."""
    return long_word_occurrences(words(spark, folder), longer_than).select(
        "work_id", "line_no", "pos", "word_length", "word"
    )


def occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return with_length(words(spark, folder))


def stratum_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Rate per word-length stratum: 1.0 under 20 occurrences, 0.1 up to 99, else 0.01."""
    return fractions_of(occurrences(spark, folder), "word_length")


def marked_word_sample(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    occ = occurrences(spark, folder)
    return mark_stratified(occ, "word_length", fractions_of(occ, "word_length"), seed, OCCURRENCE_ID)


def stratified_word_sample(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Word occurrences kept at their length stratum's rate; each occurrence decided alone."""
    return marked_word_sample(spark, folder, seed).where("kept").select(
        "work_id", "line_no", "pos", "word", "word_length"
    )


def sample_audit(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per stratum: occurrences, kept occurrences (0 if none) and achieved ratio."""
    return audit_from_marks(marked_word_sample(spark, folder, seed), "word_length").select(
        "word_length", "n", "n_sampled", "ratio"
    )


def sample_totals(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """All occurrences, all kept occurrences and the overall ratio."""
    return totals_of(sample_audit(spark, folder, seed))


def word_count_per_work(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word frequencies per book."""
    return count_by(words(spark, folder), "work_id", "word")


def vocabulary_size_per_work(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: lines, blank lines (no token), tokens and distinct cleaned words."""
    src = lines(spark, folder)
    per_line = src.select("work_id", F.size(textfn.whitespace_tokens(F.col("line"))).alias("_k"))
    line_stats = per_line.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_k") == 0).alias("n_blank"),
        F.sum("_k").cast("long").alias("n_tokens"),
    )
    vocab = extract_words(src).groupBy("work_id").agg(F.count_distinct("word").alias("n_words"))
    return line_stats.join(vocab, "work_id", "left").select(
        "work_id", "n_lines", "n_blank", "n_tokens",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
    )


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per book: exact tokens and a HyperLogLog++ estimate of distinct cleaned words."""
    return words(spark, folder).groupBy("work_id").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("word", rsd).cast("long").alias("n_words_est"),
    )


def word_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked word counts as ``word`` padded to 15 code points, `` : ``, count."""
    return sorted_word_count(spark, folder).select(
        "rank", formatting.aligned_count(F.col("word"), F.col("n")).alias("line")
    )


def word_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned words written one per line as plain text and read back as lines."""
    path = work_path(spark, "words")
    textio.write_lines(words(spark, folder), path, "word", mode="overwrite")
    return textio.read_lines(spark, path, "word")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words of the books, and how much more often than by chance they meet (``lift``).

    Pairs within a line are counted where the line is read. Only the first and last word of each line
    are put in order, within runs of lines, so that a long book is spread over tasks.
    """
    # Punctuation can go before the split: no two tokens become one, and empty words vanish.
    words_of = textfn.whitespace_tokens(textfn.strip_punctuation(F.col("line")))
    texts = lines(spark, folder).select(*LINE_ID, words_of.alias("w")).where("size(w) > 0")
    inside = texts.where("size(w) > 1").selectExpr(
        "inline(arrays_zip(slice(w, 1, size(w) - 1), slice(w, 2, size(w) - 1)))")
    ends = texts.selectExpr(*LINE_ID, "struct(w[0] AS head, element_at(w, -1) AS tail) AS ends")
    across = consecutive(ends, "work_id", f"line_no DIV {RUN_LINES}", ["line_no"], "ends")
    pairs = inside.toDF("first", "second").unionByName(across.selectExpr("this.tail AS first", "next.head AS second"))
    path = work_path(spark, "word_pairs")
    records.write_records(count_by(pairs, "first", "second"), path)
    counts = records.read_records(spark, path)
    firsts = counts.groupBy("first").agg(F.sum("n").alias("n_first"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("n_second"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.join(firsts, "first").join(seconds, "second").crossJoin(F.broadcast(total)).selectExpr(
        "first", "second", "n", "n_first", "n_second",
        "CAST(n AS DOUBLE) * total / (CAST(n_first AS DOUBLE) * n_second) AS lift")


# ---------------------------------------------------------------------------------------------
# Plain text files


def all_word_counts(texts: DataFrame) -> DataFrame:
    """``(counting, word, n)``: the words of ``line``, counted in all four ways from one read.

    Tokens are counted as they are, for both ways to split a line. Their cleaned forms are counted from
    these counts, which are far fewer than the tokens.
    """
    split = texts.selectExpr(
        f"posexplode(array({textfn.whitespace_tokens_sql('line')}, {textfn.space_tokens_sql('line')})) AS (way, tokens)",
    ).selectExpr("way", "explode(tokens) AS word")
    raw = count_by(split, "way", "word")
    word, single = F.col("word"), F.col("way") == 1
    counted = raw.select(F.explode(F.array(
        F.struct(F.when(single, "space_word_count").otherwise("raw_word_count").alias("counting"), "word", "n"),
        F.struct(F.when(single, "space_clean_word_count").otherwise("clean_word_count").alias("counting"),
                 F.when(single, textfn.strip_punctuation(word, narrow=True)).otherwise(
                     textfn.strip_punctuation(word)).alias("word"), "n"),
    )).alias("c")).select("c.*")
    return counted.groupBy("counting", "word").agg(F.sum("n").alias("n"))


def text_files_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """The four word counts of a text file, or of all text files of a folder."""
    return all_word_counts(textio.read_lines(spark, path))


def books_from_files(spark: SparkSession, path: str) -> str:
    """Store text files as a table of book lines, and return the folder that holds it.

    Every analysis of this module then runs on the files. A file is a work; its lines are numbered in their
    order, with gaps. The numbers are written with the lines, so a sample by line stays the same
    when a task runs again.
    """
    folder = work_path(spark, "text_files")
    found = spark.read.text(path).selectExpr(
        "xxhash64(_metadata.file_path) AS work_id", "monotonically_increasing_id() AS line_no", "value AS line")
    records.write_records(found, table_path(folder, BOOK_LINES))
    return folder

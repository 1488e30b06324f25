"""Splitting lines into word occurrences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text


def tokenize(
    lines: DataFrame,
    column: str = "line",
    mode: str = "whitespace",
    keep: Sequence[str] = (),
    word: str = "word",
) -> DataFrame:
    """One row per token with its 0-based ``pos`` in the line.

    ``mode="whitespace"`` splits on runs of Unicode white space (a blank line gives no token);
    ``mode="space"`` trims U+0000-U+0020 at the ends and splits at every single space (empty
    tokens kept). ``keep`` columns (e.g. ``work_id, line_no``) are carried onto each token.
    """
    if mode == "whitespace":
        tokens = text.whitespace_tokens_sql(column)
    elif mode == "space":
        tokens = text.space_tokens_sql(column)
    else:
        raise ValueError("mode must be 'whitespace' or 'space'")
    exploded = lines.selectExpr(*keep, f"posexplode({tokens}) AS (pos, {word})")
    return exploded.selectExpr(*keep, "CAST(pos AS BIGINT) AS pos", word)


def clean_words(tokens: DataFrame, word: str = "word", narrow: bool = False) -> DataFrame:
    """Delete the punctuation set from each token in place (case and Unicode form kept)."""
    return tokens.withColumn(word, text.strip_punctuation(F.col(word), narrow))


def extract_words(
    lines: DataFrame,
    column: str = "line",
    keep: Sequence[str] = ("work_id", "line_no"),
    mode: str = "whitespace",
    narrow: bool = False,
) -> DataFrame:
    """Cleaned word occurrences ``(*keep, pos, word)``: tokenize, then delete punctuation."""
    return clean_words(tokenize(lines, column, mode, keep), narrow=narrow)


def with_length(words: DataFrame, word: str = "word", name: str = "word_length") -> DataFrame:
    """Add the word's length in code points."""
    return words.selectExpr("*", f"CAST(length({word}) AS BIGINT) AS {name}")


def long_words(words: DataFrame, longer_than: int = 16, word: str = "word") -> DataFrame:
    """Occurrences of words longer than ``longer_than`` code points, with ``word_length``."""
    return with_length(words, word).where(F.col("word_length") > int(longer_than))

"""Tokenizing and cleaning words with native string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are not white space. White space is what
# Python's str.isspace() accepts: U+0009-U+000D, U+001C-U+001F, U+0085 and every Unicode
# separator (Zs, Zl, Zp, which includes the no-break space U+00A0 and the em space U+2003).
# Spark's \s would miss the separators, so the class is spelled out.
TOKEN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# Leading and trailing characters U+0000-U+0020, the set a JVM String.trim() removes.
EDGE_CONTROL_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# The 32 punctuation characters deleted from white-space tokens (backslash included).
WIDE_PUNCTUATION = "!\"#%'()*+,-./:;<=>?@[\\]^_`{|}~¡¿"

# The 15 punctuation characters deleted from single-space tokens.
NARROW_PUNCTUATION = "¡!\"'#%,-.:;?¿{}"


def whitespace_tokens_sql(line: str) -> str:
    """SQL for the array of white-space separated tokens of a line."""
    return f"regexp_extract_all({line}, r'{TOKEN_PATTERN}', 0)"


def space_tokens_sql(line: str) -> str:
    """SQL for the array of single-space tokens of a line trimmed of U+0000-U+0020."""
    return f"split(regexp_replace({line}, r'{EDGE_CONTROL_PATTERN}', ''), ' ', -1)"


def whitespace_tokens(line: Column) -> Column:
    """Array of the white-space separated tokens of a line; a blank line gives an empty array."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def space_tokens(line: Column) -> Column:
    """Array of tokens from trimming U+0000-U+0020 at both ends and splitting at every space.

    Two spaces give an empty token between them and a line that is empty after trimming gives
    one empty token. Tabs and no-break spaces do not split.
    """
    trimmed = F.regexp_replace(line, EDGE_CONTROL_PATTERN, "")
    return F.split(trimmed, " ", -1)


def delete_chars(word: Column, chars: str) -> Column:
    """Delete every occurrence of each character of ``chars`` anywhere in ``word``."""
    return F.translate(word, chars, "")


def strip_punctuation(word: Column, narrow: bool = False) -> Column:
    """Delete the wide (32) or narrow (15) punctuation set from a token, case kept."""
    return delete_chars(word, NARROW_PUNCTUATION if narrow else WIDE_PUNCTUATION)


def code_points(word: Column) -> Column:
    """Length in Unicode code points (a decomposed accent counts as its own code point)."""
    return F.length(word).cast("long")

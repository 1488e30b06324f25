"""Exact token counts without merging most words.

Byte-pair encoding works on pre-tokens (words, digits, runs of signs), each on its own. Which strings
of the vocabulary encode alone as a single token is settled once, before the texts are read:
pre-tokens among them count as one token each, and only the rest go through the merges, each
distinct one once per task. White space parts pre-tokens, so a task also remembers the tokens of whole
words, and splits only words that are new to it.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tables import read
from tessera.llm.words import slices

END = "</w>"
#: Remembered counts of words, and of merged pre-tokens, in one task.
REMEMBERED = 1_000_000
# The split pattern of the word-end vocabularies, for text within Latin letters (below U+0250).
_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼-¾]+|[\d²³¹¼-¾]"
                    r"|(?:[^\w\s]|_)+")
_BEYOND = re.compile("[^\u0009-\u000d -~\u00a0-\u024f]")
# Python parts words at these control characters, the vocabularies may not.
_SEPARATORS = re.compile("[\x1c-\x1f\x85]")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that, standing alone, encode as exactly one token."""
    words = [w[:-len(END)] for w in tokenizer.get_vocab() if w.endswith(END) and w != END]
    words = [w for w in words if w.isascii() and _SPLIT.findall(w.lower()) == [w]]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens as the library does, for a lower-casing vocabulary with word ends."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pretokens = dict.fromkeys(whole, 1)
        self.words: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the tokens of new words."""
        # Letters beyond Latin, and special tokens written out in a text, are left to the library.
        foreign = [w for w in words if _BEYOND.search(w) or any(s in w for s in self.special)]
        self.words.update(zip(foreign, self._encoded(foreign)))
        parts = {w: _SPLIT.findall(unicodedata.normalize("NFC", w).lower()) for w in words if w not in self.words}
        if len(self.pretokens) > REMEMBERED:
            self.pretokens = {p: 1 for p, n in self.pretokens.items() if n == 1}
        rest = list({p for found in parts.values() for p in found}.difference(self.pretokens))
        self.pretokens.update(zip(rest, self._encoded(rest)))
        self.words.update((w, sum(map(self.pretokens.__getitem__, found))) for w, found in parts.items())

    def __call__(self, text: str) -> int:
        if _SEPARATORS.search(text):
            return self._encoded([text])[0]
        words = text.split()
        new = set(words).difference(self.words)
        if new:
            if len(self.words) > REMEMBERED:
                self.words, new = {}, set(words)
            self._learn(list(new))
        return sum(map(self.words.__getitem__, words))


def with_token_counts(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole text; a null text has none.

    ``vocabulary`` is the path of a tokenizer file that every executor can read. A column named
    ``n_tokens`` is replaced; no other column matters.
    """
    whole = whole_tokens(Tokenizer.from_file(vocabulary))
    names = [c for c in docs.columns if c != "n_tokens"]
    rows = docs.select(F.struct(*names).alias("row"), F.col(column).alias("words_of"))
    schema = rows.select("row").schema.add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary, whole)
        for part in slices(batches, "words_of"):
            counts = [counter(t) if t else 0 for t in part.column("words_of").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(counts, pa.int64())], ["row", "n_tokens"])

    return rows.mapInArrow(count, schema).select("row.*", "n_tokens")


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether they exceed ``limit``
    (``doc_id, n_bytes, n_tokens, over_limit``).

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return with_token_counts(docs, vocabulary).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""Token counts of whole texts, without their tokens.

Byte-pair merging takes a word from its single bytes to its tokens, one merge
at a time, and every merge removes one symbol: the number of tokens is the
number of bytes less the number of merges.  The next pair comes off a heap and
neighbours are held in a linked list; no identifiers are gathered.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftscope.llm.bpe import LATIN, Remembered, byte_symbols, merge_by_rank, merge_table, read_vocabulary

#: Counts that a worker process remembers; each is one small number.
REMEMBERED_COUNTS = 400_000
#: White space as the vocabularies' split patterns see it.
SPACE = "\t-\r \x85\xa0  -     　"


class TokenCounter:
    """Counts the tokens of byte-level vocabularies that keep white space."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.split = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        self.ids, self.merges = spec["model"]["vocab"], merge_table(spec["model"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        # A token never runs from other characters into white space, so texts
        # can be cut there: white space goes with what follows it.
        self.chunks = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.symbols = byte_symbols()
        self.simple = re.compile(f"( ?[{LATIN}]+)([.,;:!?]*)").fullmatch
        self.words = Remembered(self._count_word, REMEMBERED_COUNTS)
        self.counts = Remembered(self._count_chunk, REMEMBERED_COUNTS)

    def _count_word(self, word: str) -> int:
        return len(word) - merge_by_rank([self.ids[c] for c in word], self.merges)

    def _count_chunk(self, chunk: str) -> int:
        if plain := self.simple(chunk):
            letters, marks = plain.groups()
            word = letters.encode().decode("latin-1").translate(self.symbols)
            return self.words[word] + (self.words[marks] if marks else 0)
        return sum(self.words[word] for word, _ in self.split(chunk))

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token inside it counts as one."""
        if not text:
            return 0
        parts = self.special.split(text) if "<" in text else [text]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, self.chunks(part))) for part in parts)


@lru_cache(maxsize=1)
def worker_counter(vocabulary: str) -> TokenCounter:
    """The counter of this worker process; all of its tasks share one."""
    return TokenCounter(vocabulary)


def count_tokens(df: DataFrame, vocabulary_path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add column ``count``: how many tokens the whole text has.

    A null or empty text has none.  Other columns pass unchanged; a column
    already named ``count`` is replaced.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        counter = worker_counter(vocabulary.value)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return df.withColumn(count, counted(F.col(text)))

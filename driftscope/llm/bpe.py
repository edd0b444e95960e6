"""Byte-pair encoding and decoding of whole texts.

A vocabulary says where no merge can ever reach: when two neighbouring bytes
occur inside none of its tokens, every encoding has a token boundary between
them.  Words are cut at those forced boundaries, each fragment is merged on
its own, and the results are concatenated.  Fragments are short and repeat
far more often than words, so nearly all of them come from a small cache.

Texts are first cut at white space, which the tokenizers handled here drop
or keep at the front of a word; nothing in their rules looks across it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import concat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Entries that a worker process remembers before it starts afresh, and the
#: length from which a piece of text is worked out anew each time.
CACHE_ENTRIES, LONG_PIECE = 100_000, 100
#: Fragments up to this length are merged without a heap.
FEW_SYMBOLS = 24
#: Latin letters that every rule set here takes as letters and that have no
#: other composed form; most words are a run of them and a few marks.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"


def byte_symbols() -> str:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the rest for U+0100 onward.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


class Remembered(dict):
    """Results of ``function`` by text; emptied when ``limit`` are held."""

    def __init__(self, function, limit: int = CACHE_ENTRIES):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if len(key) >= LONG_PIECE:
            return value
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def merge_table(model: dict) -> dict[tuple[int, int], tuple[int, int]]:
    """(left id, right id) -> (rank, merged id) of a vocabulary's merges."""
    ids, table = model["vocab"], {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        table[ids[left], ids[right]] = rank, ids[left + right]
    return table


def merge_by_rank(symbols: list, merges: dict) -> int:
    """Merge neighbours in place, lowest rank first; returns how many merged.

    A heap holds the mergeable pairs and a linked list the neighbours, so a
    fragment of n symbols takes n log n steps.  Absorbed symbols become None.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        if found := merges.get((symbols[i], symbols[i + 1])):
            heap.append((found[0], i, found[1]))
    heapify(heap)
    merged = 0
    while heap:
        _, i, new = heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n:
            continue
        found = merges.get((symbols[i], symbols[j]))
        if found is None or found[1] != new:
            continue
        symbols[i], symbols[j] = new, None
        merged += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if found := merges.get((new, symbols[k])):
                heappush(heap, (found[0], i, found[1]))
        if (h := before[i]) >= 0 and (found := merges.get((symbols[h], new))):
            heappush(heap, (found[0], h, found[1]))
    return merged


def merge_short(symbols: list, merges: dict) -> None:
    """Merge neighbours in place, lowest rank first; absorbed symbols go.

    Looks at all pairs before each merge: the quickest way for a few symbols.
    """
    none = (len(merges), -1)
    found = [merges.get(pair, none) for pair in zip(symbols, symbols[1:])]
    while found and (best := min(found)) is not none:
        i = found.index(best)
        symbols[i:i + 2] = [best[1]]
        del found[i]
        if i:
            found[i - 1] = merges.get((symbols[i - 1], best[1]), none)
        if i < len(found):
            found[i] = merges.get((best[1], symbols[i + 1]), none)


class FragmentEncoder:
    """Encodes texts with one lower-casing vocabulary, fragment by fragment."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        # Only the rules that clean and cut texts are asked of the library, which would hold all tokens again.
        self.rules = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}))
        self.ids, self.merges = model["vocab"], merge_table(model)
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.joined = {a + b for token in self.ids
                       for t in [token.removesuffix(self.end) if self.end else token] for a, b in zip(t, t[1:])}
        self.symbols = byte_symbols()
        self.simple = re.compile(f"([{LATIN}]+)([.,;:!?]*)").fullmatch
        self.inner = Remembered(partial(self._merge_fragment, ""))
        self.last = Remembered(partial(self._merge_fragment, self.end))
        self.chunks = Remembered(self._encode_chunk)

    def _merge_fragment(self, suffix: str, text: str) -> tuple[int, ...]:
        symbols = [self.ids[c] for c in text[:-1]]
        symbols.append(self.ids[text[-1] + suffix])
        if len(symbols) <= FEW_SYMBOLS:
            merge_short(symbols, self.merges)
            return tuple(symbols)
        merge_by_rank(symbols, self.merges)
        return tuple(s for s in symbols if s is not None)

    def fragments_of(self, word: str) -> list[str]:
        """The word cut wherever two neighbours occur in no token."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if self.joined.issuperset(map(concat, word, word[1:])):
            return self.last[word]
        *inner, last = self.fragments_of(word)
        out = [i for fragment in inner for i in self.inner[fragment]]
        return (*out, *self.last[last])

    def _encode_plain(self, text: str) -> list[int]:
        text = self.rules.normalizer.normalize_str(text)
        return [i for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(text) for i in self._encode_word(word)]

    def _encode_chunk(self, chunk: bytes) -> tuple[int, ...]:
        text = chunk.decode()
        if plain := self.simple(text):
            letters, marks = plain.groups()
            word = letters.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.symbols)
            return self._encode_word(word) + self._encode_word(marks) if marks else self._encode_word(word)
        if not self.special or "<" not in text:
            return tuple(self._encode_plain(text))
        out: list[int] = []
        for i, part in enumerate(self.special_pattern.split(text)):
            out += [self.special[part]] if i % 2 else self._encode_plain(part) if part else []
        return tuple(out)

    def forget(self) -> None:
        """Drop all remembered pieces, so that an idle worker holds none."""
        for pieces in (self.inner, self.last, self.chunks):
            pieces.clear()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null counts as empty."""
        chunks = (text or "").encode().split()
        return np.fromiter(chain.from_iterable(map(self.chunks.__getitem__, chunks)), np.int32)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> FragmentEncoder:
    """The encoder of this worker process; all of its tasks share one."""
    return FragmentEncoder(vocabulary)


def id_lists(encoder: FragmentEncoder, texts: pa.Array) -> pa.ListArray:
    """The token ids of each text."""
    rows = [encoder.encode(t.as_py()) for t in texts]
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))


def token_names(vocabulary: str) -> list[str | None]:
    """The token of each id; none for ids that the vocabulary leaves out."""
    spec = json.loads(vocabulary)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i) for i in range(max(names) + 1)]


def written_out(tokens: list[str | None], lists: pa.Array) -> pa.Array:
    """The tokens of each list of ids, joined by one space."""
    known = range(len(tokens))
    flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(
        lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    whole = not len(flat) or (flat.min() >= 0 and flat.max() < len(tokens) and None not in tokens)
    out, start = [], 0
    for end in ends.tolist():
        row = flat[start:end].tolist()
        out.append(" ".join(map(tokens.__getitem__, row) if whole else
                            [tokens[i] for i in row if i in known and tokens[i] is not None]))
        start = end
    return pa.array(out, pa.string())


def encode_texts(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column ``ids``: the token ids of the whole text.

    For byte-level vocabularies whose rules lower the case and drop white space.  Special tokens inside a
    text are recognised as the vocabulary declares them; none are added.  A
    null or blank text gives an empty list; other columns pass unchanged, and
    a column already named ``ids`` is replaced.  Workers keep no remembered
    pieces after a task, so other steps of a pipeline have their memory.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(vocabulary.value)
        for texts in batches:
            # Workers of several steps wait side by side: none keeps the memory of earlier batches.
            pa.default_memory_pool().release_unused()
            yield id_lists(encoder, texts)
        encoder.forget()
        pa.default_memory_pool().release_unused()

    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: the tokens of ``ids`` written out.

    Tokens are joined by one space, as for every vocabulary that declares no
    decoder.  An empty or null list gives an empty text, and an id outside the
    vocabulary nothing.
    """
    table = df.sparkSession.sparkContext.broadcast(token_names(read_vocabulary(vocabulary_path)))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return written_out(table.value, lists)

    return df.withColumn(text, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def round_trip(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """Both columns of ``encode_texts`` and ``decode_ids`` from one pass in Python.

    A task then needs one worker, and the ids go through it once.  Workers keep
    remembered pieces for their next task.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = worker_encoder(vocabulary.value), token_names(vocabulary.value)
        for texts in batches:
            lists = id_lists(encoder, texts)
            yield pa.StructArray.from_arrays([lists, written_out(tokens, lists)], ["ids", "text"])

    row = F.struct(*df.columns).alias("_row")
    kept = [F.col("_row")[c].alias(c) for c in df.columns if c not in (ids, decoded)]
    return df.select(row, both(F.col(text)).alias("_both")).select(*kept, F.col("_both.ids").alias(ids), F.col("_both.text").alias(decoded))


def digest_of_ids(ids: Column) -> Column:
    """Lowercase SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)

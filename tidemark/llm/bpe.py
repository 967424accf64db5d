"""Byte-pair encoding by backtracking, and decoding by an offset table.

A word's tokens are found from left to right: an Aho-Corasick automaton finds the longest token at
a position, a table leads to the shorter ones, the first that may follow the previous token is
taken, and a dead end gives the last token back. Two tokens may stand side by side only if no merge would have crossed
their boundary, which a table of merges answers. This gives exactly the tokens of the merge rules,
in time linear in the word.

The vocabulary is a tokenizer file with word-end suffixes (lower case, white space dropped).
A NULL text is empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

# Unicode white space. Python's str.split() also splits at the four separators U+001C to U+001F.
NO_SPACE = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")

# Chunks of text with known tokens that a worker keeps; beyond that it starts afresh.
KEPT_CHUNKS = 600_000

END = "\n"
ENCODED = (
    T.StructType()
    .add("n_tokens", T.LongType())
    .add("ids_sha256", T.StringType())
    .add("decoded_sha256", T.StringType())
)


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Known(dict):
    """Token ids of the chunks met so far; a missing one is encoded."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.letters = byte_alphabet()
        ranks = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left part, right part
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            ranks[a, b] = rank
            self.made.setdefault(whole, (rank, a, b))
        self.ranks = ranks
        self.follows: dict[tuple[int, int], bool] = {}
        spelled: dict[str, int] = {}
        for token, i in vocab.items():
            # A token that other merges would split differently never comes out of the rules.
            if i in self.made and not self._apart(self.made[i][1], self.made[i][2], self.made[i][0]):
                continue
            spelled[token.removesuffix(suffix) + END if token.endswith(suffix) and token != suffix else token] = i
        # From each token: its length, and the next shorter token that starts the same way.
        self.lengths = {i: len(s) for s, i in spelled.items()}
        self.shorter = {
            i: next((spelled[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in spelled), -1) for s, i in spelled.items()
        }
        self.automaton = ahocorasick.Automaton()
        for s, i in spelled.items():
            self.automaton.add_word(s, i)
        self.automaton.make_automaton()
        # Tokens decode to their vocabulary strings, with a space between two tokens.
        strings = {i: s.encode() + b" " for s, i in (vocab | self.special).items()}
        table = [strings.get(i, b" ") for i in range(max(strings) + 1)]
        self.sizes = np.array([len(s) for s in table], np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.known = Known(self._chunk)

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge of a rank under ``before`` crosses the boundary of the two tokens.

        The merges that made the tokens are undone from the last to the first. The parts that
        then touch were neighbours until that merge, so a merge of the two with a lower rank
        would have come first. At equal ranks the pair further left goes first.
        """
        while True:
            if self.ranks.get((left, right), before) < before:
                return False
            l_rank, r_rank = self.made.get(left, (-1,))[0], self.made.get(right, (-1,))[0]
            if l_rank < 0 and r_rank < 0:
                return True
            if l_rank > r_rank:
                before, left = min(before, l_rank), self.made[left][2]
            else:
                before, right = min(before, r_rank + 1), self.made[right][1]

    def _may_follow(self, left: int, right: int) -> bool:
        known = self.follows.get((left, right))
        if known is None:
            if len(self.follows) > 1_000_000:
                self.follows.clear()
            known = self.follows[left, right] = self._apart(left, right, len(self.ranks) + 1)
        return known

    def word_tokens(self, word: str) -> list[int]:
        """Tokens of one word, given in the byte alphabet."""
        word += END
        n, longest, sizes, shorter, follows = len(word), self.automaton.iter_long, self.lengths, self.shorter, self.follows
        out: list[int] = []
        at, dead = 0, set()
        token = next(longest(word))[1]
        while True:
            while token >= 0:
                end = at + sizes[token]
                if end not in dead:
                    fits = not out or follows.get((out[-1], token))
                    if fits or (fits is None and self._may_follow(out[-1], token)):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                if end == n:
                    return out
                at = end
                # Only the end mark alone starts no token: the last character went without it.
                token = next(longest(word, at), (at, -1))[1]
            else:
                # The tokens up to a position are unique, so nothing else can lead on from here.
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                token = shorter[token]

    def _word(self, word: str) -> bytes:
        """Token ids of one piece of text as little-endian 32-bit integers."""
        spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", self.word_tokens(spelled)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of text without white space."""
        text = chunk.lower() if chunk.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", chunk))
        if text.isalpha():
            return self._word(text) if text == chunk else self.known[text]
        if text[-1] in ".," and text[:-1].isalpha():
            return self.known[text[:-1]] + self.known[text[-1]] if len(text) > 1 else self._word(text)
        return b"".join(map(self._word, self.pieces.findall(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; special tokens count only where their string stands."""
        text, out, at = text or "", [], 0
        for m in self.special_pattern.finditer(text) if "<|" in text else ():
            out += [*map(self.known.__getitem__, _chunks(text[at : m.start()])), np.array([self.special[m[0]]], "<u4").tobytes()]
            at = m.end()
        out += map(self.known.__getitem__, _chunks(text[at:] if at else text))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the tokens' strings, gathered from the table in blocks."""
        out = []
        for at in range(0, len(ids), 1 << 16):
            block = ids[at : at + (1 << 16)]
            sizes = self.sizes[block]
            ends = np.cumsum(sizes)
            shift = np.repeat(self.offsets[block] - ends + sizes, sizes)
            out.append(self.bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)[:-1]


def _chunks(text: str) -> list[str]:
    return NO_SPACE.findall(text) if SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """One encoder per worker and file."""
    return WordBpe(path)


def vocabulary_path() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_ids(text: Column | str, path: str) -> Column:
    """The text's token ids as an array."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: load(path).encode(t).astype("int64"), na_action=None)

    return encoded(text)


def decoded_text(ids: Column | str, path: str) -> Column:
    """The string of an array of token ids."""

    @F.pandas_udf(T.StringType())
    def decoded(rows: pd.Series) -> pd.Series:
        return rows.map(lambda r: load(path).decode(np.asarray(r, "int64")).decode())

    return decoded(ids)


def digests(text: Column | str, path: str, keep_ids: bool = False) -> Column:
    """Number of tokens, SHA-256 of the ids and of the text decoded from them.

    Encoding and decoding share one pass, so ids travel from Python to Spark only with ``keep_ids``,
    as the member ``token_ids``.
    """
    ids_field = T.StructField("token_ids", T.ArrayType(T.LongType()))
    schema = T.StructType([*ENCODED, ids_field] if keep_ids else [*ENCODED])

    @F.pandas_udf(schema)
    def digested(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = load(path), []
        for text in texts:
            ids = bpe.encode(text)
            decoded = bpe.decode(ids)
            row = len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
            rows.append((*row, ids.astype("int64")) if keep_ids else row)
        return pd.DataFrame(rows, columns=schema.names)

    return digested(text)


def encoded_documents(docs: DataFrame, path: str) -> DataFrame:
    return docs.select("doc_id", digests("text", path).alias("d")).select("doc_id", "d.*")


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return encoded_documents(read_table(spark, folder, "documents"), vocabulary_path())


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the text and token ids of the documents that are left, with their digests.

    Repeated rows are encoded each; a NULL text has no tokens.
    """
    encoded = digests("text", vocabulary_path(), keep_ids=True)
    return docs.select("doc_id", "text", encoded.alias("d")).select("doc_id", "text", "d.*")

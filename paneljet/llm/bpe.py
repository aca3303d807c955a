"""Byte-level BPE by backtracking over longest matches, and decoding by an offset table.

A token sequence is the BPE encoding of a text exactly when each adjacent pair
of tokens is compatible: the merge rules, applied to the pair's own bytes, give
that pair back. So a word is encoded by taking the longest token that an
Aho-Corasick automaton finds at each position, accepting it only when it is
compatible with the token before, and stepping back to a shorter one otherwise.
Each prefix of a word has one encoding, so a position that failed once is never
tried again and the work stays linear. Pair verdicts are kept in a table.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE model; it is
read where the job starts and sent to the tasks, a few megabytes at most.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a byte-level BPE model cuts a text into pre-tokens before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHE_ENTRIES = 400_000
BATCH_ROWS = 1_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: visible Latin-1
    characters for themselves, the other bytes from U+0100 on, in order."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary; words and tokens are Latin-1 strings of bytes."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        to_byte = {ord(c): b for c, b in byte_alphabet().items()}
        ids = {token.translate(to_byte): i for token, i in file["model"]["vocab"].items()}
        # Of the tokens that the merge rules make: the rule's rank and the two parts.
        self.rank = dict.fromkeys(ids.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.rules: dict[tuple[int, int], int] = {}
        for rank, rule in enumerate(file["model"]["merges"]):
            left, right = (part.translate(to_byte) for part in (rule.split(" ") if isinstance(rule, str) else rule))
            made, halves = ids[left + right], (ids[left], ids[right])
            self.rules[halves] = rank
            if self.rank[made] < 0:
                self.rank[made], self.halves[made] = rank, halves
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.automaton = ahocorasick.Automaton()
        self.length = {i: len(token) for token, i in ids.items()}
        # For each token the next shorter one that it starts with, or -1.
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), -1) for t, i in ids.items()}
        for token, i in ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

        contents = {i: token.encode("latin-1") for token, i in ids.items()}
        contents |= {i: text.encode() for text, i in self.special.items()}
        table = [contents.get(i, b"") for i in range(max(contents) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in table])])

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge rule joins bytes of both tokens while they are built side by side.

        Merging goes by rank, so the parts that touch can be followed backwards
        from the finished tokens: the part made last is undone first. A rule that
        joins the touching parts applies if its turn comes while both exist; among
        equal ranks the leftmost merge comes first.
        """
        never = len(self.rules)
        left_until = right_until = never
        while True:
            rank = self.rules.get((left, right), never)
            if rank < left_until and rank <= right_until and rank < never:
                return False
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                right_until, right = self.rank[right], self.halves[right][0]
            else:
                return True

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, are their own encoding."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHE_ENTRIES:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        tokens: list[int] = []
        ends = [0]  # where each token so far ends
        failed: set[int] = set()
        # Longest matching takes these tokens, last one first. Most words are done with them.
        ahead = [token for _, token in self.automaton.iter_long(word)][::-1]
        longest: list[int] = []
        token = ahead.pop()
        while True:
            start = ends[-1]
            while token >= 0 and (
                start + self.length[token] in failed or (tokens and not self.compatible(tokens[-1], token))
            ):
                token = self.shorter[token]
                ahead = []
            if token < 0:
                failed.add(ends.pop())
                token, ahead = self.shorter[tokens.pop()], []
                continue
            tokens.append(token)
            ends.append(start + self.length[token])
            if ends[-1] == len(word):
                return tokens
            if ahead:
                token = ahead.pop()
            else:
                longest = longest or self._longest_tokens(word)
                token = longest[ends[-1]]

    def _longest_tokens(self, word: str) -> list[int]:
        """For each position of a word the longest token that starts there, found in one pass."""
        longest = [-1] * len(word)
        for end, token in self.automaton.iter(word):  # by rising end, so a longer token comes later
            longest[end + 1 - self.length[token]] = token
        return longest

    def _encode_part(self, part: str) -> bytes:
        found = []
        for word in PRE_TOKEN.findall(part):
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= CACHE_ENTRIES:
                    self.words.clear()
                ids = np.array(self.encode_word(word.encode().decode("latin-1")), np.int32).tobytes()
                if len(word) < 100:
                    self.words[word] = ids
            found.append(ids)
        return b"".join(found)

    def encode_plain(self, text: str) -> list[bytes]:
        """Packed token ids of the parts of a text without special tokens, in order.

        A pre-token never goes on from a visible character into white space, so a
        text may be cut before each space that follows one.
        """
        first, *parts = text.split(" ")
        found = list(map(self.parts.get, parts))
        if None in found:
            for i, part in enumerate(parts):
                if found[i] is None:
                    if not part or part[0].isspace() or part[-1].isspace():
                        return [self._encode_part(text)]
                    found[i] = self._encode_part(" " + part)
                    if len(self.parts) >= CACHE_ENTRIES:
                        self.parts.clear()
                    if len(part) < 100:
                        self.parts[part] = found[i]
        if first[-1:].isspace():
            return [self._encode_part(text)]
        return [self._encode_part(first), *found]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token's string in it becomes that token."""
        if not any(token in text for token in self.special):
            return np.frombuffer(b"".join(self.encode_plain(text)), np.int32)
        found = []
        for piece in self.special_split.split(text):
            if piece in self.special:
                found.append(np.array([self.special[piece]], np.int32).tobytes())
            elif piece:
                found += self.encode_plain(piece)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, gathered through the offset table."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        return self.token_bytes[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary file's content, built once in each process."""
    return BytePairCodec(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _decoded(bpe: BytePairCodec, ids: np.ndarray) -> str:
    return bpe.decode(ids.astype(np.int64)).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", round_trip: bool = False) -> DataFrame:
    """One row per document: its id and ``tokens`` (array of token ids).

    With ``round_trip`` also ``text``, decoded from the tokens by the same task,
    which spares a second process with a vocabulary of its own.

    ``vocabulary`` is the content of the vocabulary file. Null texts count as
    empty and have no tokens. Repeated rows are encoded each; extra columns are
    dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                ids, texts = batch.slice(start, BATCH_ROWS).columns
                found = [bpe.encode(text.as_py() or "") for text in texts]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                values = pa.array(np.concatenate([np.empty(0, np.int32), *found]))
                columns = {"id": ids, "tokens": pa.ListArray.from_arrays(pa.array(ends), values)}
                if round_trip:
                    columns["text"] = pa.array([_decoded(bpe, tokens) for tokens in found], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, tokens array<int>" + (", text string" if round_trip else "")
    rows = docs.select(F.col(id_column).alias("id"), "text")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the column ``text`` decoded from ``tokens`` (null tokens give an empty text).

    Bytes that aren't UTF-8, as parts of a character cut in two, become U+FFFD.
    """
    encoded = encoded.drop("text")
    names = encoded.columns
    at = names.index("tokens")
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            lists = batch.column(at)
            texts = []
            for i in range(len(lists)):
                ids = lists[i].values
                texts.append("" if ids is None else _decoded(bpe, ids.to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("text", T.StringType())]))

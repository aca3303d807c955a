"""Token counts that follow edits without encoding the whole text again.

A document's tree has a leaf for every run of pre-tokens and, above the leaves,
the sums of their characters and tokens. An edit is found by going down the
tree, only the leaves it touches are encoded again, together with the next one
when the edit reaches its first characters, and the sums on the way up are
corrected by the difference.

Leaves begin at white space that follows a visible character. No pre-token spans
such a place, so leaf counts add up to the count of the text. An edit that
destroys the start of a leaf joins the leaf to the one before it.

Null texts count as empty and null edits as none. Strings of special tokens are
ordinary text here. Positions are in characters; an edit that reaches beyond the
text is cut to it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paneljet.llm.bpe import BytePairCodec, codec

LEAF_CHARACTERS = 128
SLICE_ROWS = 1_000
LEAVES = ["leaf_characters", "leaf_tokens"]
COUNTS = ["tokens_before", "tokens_after", "characters_encoded"]
_LEAF = re.compile(r".{%d,}?\S(?=[ \n])|.+" % LEAF_CHARACTERS, re.DOTALL)


def count_tokens(text: str, bpe: BytePairCodec) -> int:
    return sum(map(len, bpe.encode_plain(text))) // 4


def leaves_of(text: str) -> list[str]:
    """The text in runs of whole pre-tokens of about ``LEAF_CHARACTERS`` characters."""
    return _LEAF.findall(text)


class CountTree:
    """Characters and tokens of each leaf, with sums over pairs, pairs of pairs and so on."""

    def __init__(self, characters: list[int], tokens: list[int]):
        size = 1 << max(0, len(characters) - 1).bit_length()
        self.size = size
        self.sums = np.zeros((2 * size, 2), np.int64)
        self.sums[size : size + len(characters), 0] = characters
        self.sums[size : size + len(tokens), 1] = tokens
        while size > 1:
            self.sums[size // 2 : size] = self.sums[size : 2 * size].reshape(-1, 2, 2).sum(1)
            size //= 2

    @classmethod
    def of(cls, text: str, bpe: BytePairCodec) -> CountTree:
        leaves = leaves_of(text)
        return cls([len(leaf) for leaf in leaves], [count_tokens(leaf, bpe) for leaf in leaves])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the position where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        node = leaf + self.size
        change = np.array([characters, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, bpe: BytePairCodec) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        new = text[:start] + inserted + text[end:]
        # One character of context on either side: it may be where a leaf begins.
        first, left = self.find(max(start - 1, 0))
        last, right = self.find(min(end, max(len(text) - 1, 0)))
        right += int(self.sums[last + self.size, 0])
        while left and (new[left - 1].isspace() or new[left : left + 1] not in (" ", "\n")):
            first, left = self.find(left - 1)
        touched = new[left : right + len(new) - len(text)]
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, len(touched), count_tokens(touched, bpe))
        return new, len(touched)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])


def _with_leaves(batch: pd.DataFrame, bpe: BytePairCodec) -> pd.DataFrame:
    leaves = [leaves_of(text or "") for text in batch["text"]]
    characters = [[len(leaf) for leaf in found] for found in leaves]
    tokens = [[count_tokens(leaf, bpe) for leaf in found] for found in leaves]
    return batch.assign(leaf_characters=characters, leaf_tokens=tokens)


def _with_edits(batch: pd.DataFrame, bpe: BytePairCodec) -> pd.DataFrame:
    texts, characters, tokens, counts = [], [], [], []
    columns = (batch[c] for c in ("text", "leaf_characters", "leaf_tokens", "edits"))
    for text, leaf_characters, leaf_tokens, edits in zip(*columns, strict=True):
        tree = CountTree(leaf_characters, leaf_tokens)
        before, encoded, text = tree.tokens, 0, text or ""
        for edit in edits if edits is not None else ():
            if edit is not None:
                # A null among the edits turns the others' numbers into floats on their way here.
                start, removed = (0 if pd.isna(edit[c]) else int(edit[c]) for c in ("start", "removed"))
                text, more = tree.edit(text, start, removed, edit["inserted"] or "", bpe)
                encoded += more
        used = tree.sums[tree.size :][tree.sums[tree.size :, 0] > 0]
        texts.append(text)
        characters.append(used[:, 0])
        tokens.append(used[:, 1])
        counts.append((before, tree.tokens, encoded))
    batch = batch.assign(text=texts, leaf_characters=characters, leaf_tokens=tokens)
    batch[COUNTS] = np.array(counts, np.int64).reshape(-1, 3)
    return batch


def _by_slices(df: DataFrame, vocabulary: str, steps: list[Callable], schema: T.StructType) -> DataFrame:
    """``df`` after all steps, which one process does a few rows at a time."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(shared.value)
        for part in (batch[i : i + SLICE_ROWS] for batch in batches for i in range(0, len(batch), SLICE_ROWS)):
            for step in steps:
                part = step(part, bpe)
            yield part[schema.names]

    return df.mapInPandas(run, schema)


def _fields(names: list[str], kind: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, kind) for name in names]


def build_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``leaf_characters`` and ``leaf_tokens``, the leaves of each text's tree."""
    docs = docs.drop(*LEAVES)
    schema = T.StructType([*docs.schema, *_fields(LEAVES, T.ArrayType(T.IntegerType()))])
    return _by_slices(docs, vocabulary, [_with_leaves], schema)


def apply_edits(trees: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's ``edits`` in order and bring its tree up to date.

    ``trees`` comes from ``build_trees``, stored or not, and has an array
    ``edits`` of structs (``start``, ``removed``, ``inserted``). ``text`` and the
    leaves become those of the edited text; ``tokens_before``, ``tokens_after``
    and ``characters_encoded`` are added.
    """
    trees = trees.drop(*COUNTS)
    return _by_slices(trees, vocabulary, [_with_edits], T.StructType([*trees.schema, *_fields(COUNTS, T.LongType())]))


def count_edited(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Build the trees of ``docs`` and apply their ``edits`` in one step, without keeping texts and trees.

    Returns the other columns of ``docs`` and the counts of :func:`apply_edits`. One process
    does both, which spares a second one with a vocabulary of its own.
    """
    others = docs.drop("text", "edits", *LEAVES, *COUNTS)
    schema = T.StructType([*others.schema, *_fields(COUNTS, T.LongType())])
    return _by_slices(docs.drop(*LEAVES, *COUNTS), vocabulary, [_with_leaves, _with_edits], schema)

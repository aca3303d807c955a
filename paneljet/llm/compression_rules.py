"""Quality rules: word and repetition counts, then bands of compression ratios.

A text that says the same thing over and over compresses far better than
prose, and encoded or random data hardly compresses at all. Both the whole text
and each of its fixed-size chunks are compressed with zstandard, and the ratio
of plain to compressed bytes must lie between two limits that depend on the
length, because longer texts compress better.

Null and empty texts have no words, fail the basic rules and are not kept.
Repeated rows get equal verdicts; extra columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.llm.tables import text_bytes

WINDOW_WORDS = 8


@dataclass(frozen=True)
class CompressionBands:
    """Limits of the ratio of plain to compressed bytes.

    ``bands`` lists (from this many bytes on, lowest ratio, highest ratio) in
    order of length. ``chunk_band`` holds for every full chunk of ``chunk_bytes``
    bytes, and a text may have up to ``stray_chunks`` of its chunks outside it. The
    last chunk ends with the text, so it may overlap the one before.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 3.0),
        (128, 1.0, 2.6),
        (512, 1.2, 2.9),
        (2_048, 1.4, 3.2),
        (8_192, 1.5, 3.6),
        (32_768, 1.6, 4.2),
    )
    chunk_bytes: int = 2_048
    chunk_band: tuple[float, float] = (1.25, 3.2)
    stray_chunks: float = 0.25

    def allows(self, text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[bool, float, float]:
        """Whether a text passes, its whole ratio and its share of chunks outside the band."""

        def ratio(part: bytes) -> float:
            return len(part) / len(compressor.compress(part))

        whole = ratio(text)
        _, low, high = self.bands[bisect_right(self.bands, len(text), key=lambda b: b[0]) - 1]
        last = len(text) - self.chunk_bytes
        starts = [*range(0, last, self.chunk_bytes), last] if last >= 0 else []
        ratios = [ratio(text[i : i + self.chunk_bytes]) for i in starts]
        outside = sum(not self.chunk_band[0] <= r <= self.chunk_band[1] for r in ratios) / max(len(ratios), 1)
        return low <= whole <= high and outside <= self.stray_chunks, whole, outside


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found more than once, first finds included."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(count, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(count, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:count] += again
    steps[window:] -= again
    return int((np.cumsum(steps) > 0).sum())


def judge_text(text: bytes | None, bands: CompressionBands, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns of ``judge_documents`` after the id, for one text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    allowed, whole, outside = bands.allows(text, compressor)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        allowed and not failed,
        whole,
        outside,
    )


def judge_documents(docs: DataFrame, bands: CompressionBands = CompressionBands(), id_column: str = "doc_id") -> DataFrame:
    """One row per document with its counts and verdict.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words in eight-word runs found again) feed the
    basic rules: ``base_failed`` is true below 20 words or when over 30 % of the
    words repeat. ``kept`` also needs the compression ratios inside their bands;
    ``compression`` and ``stray_chunks`` say what they were.
    """
    names = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "compression", "stray_chunks",
    ]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = pd.DataFrame([judge_text(t, bands, compressor) for t in batch["text"]], columns=names)
            rows.insert(0, "id", batch["id"].to_numpy())
            yield rows

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (
        f"id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, compression double, stray_chunks double"
    )
    rows = text_bytes(docs, F.col(id_column).alias("id"))
    return rows.mapInPandas(judge, schema).withColumnRenamed("id", id_column)

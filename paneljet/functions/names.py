"""Province name normalisation.

Raw province spellings differ in case, padding (spaces, tabs, no-break
spaces), accents and alias forms. The canonical form is built in four steps:

1. lower-case;
2. strip Unicode white space at both ends (inner white space stays);
3. decompose to NFKD and drop combining marks (accents);
4. apply substring aliases in order.

Spark SQL has no Unicode normalisation function, so step 3 runs in a vectorised
pandas UDF. Callers apply it to *distinct* spellings or to already aggregated
rows (see :func:`canonical_province_map`), never row by row on a fact table.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's UDF code to Python workers by value, so executors need
# only pandas and the standard library, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Alias rules applied, in this order, to the lower-cased accent-free name.
PROVINCE_ALIASES: tuple[tuple[str, str], ...] = (
    ("cidade de nessara", "nessara city"),
    ("nessara cidade", "nessara city"),
    ("nessara provincia", "nessara province"),
)

# Characters that Python's str.strip() treats as white space; used so that the
# JVM-side trim agrees with the Python-side one.
WHITESPACE_CLASS = (
    "\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680"
    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
)
_TRIM_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def lower_trim(col: Column | str) -> Column:
    """Lower-case and strip Unicode white space at both ends; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), _TRIM_PATTERN, "")


def canonical_name(raw: str | None, aliases: Sequence[tuple[str, str]] = PROVINCE_ALIASES) -> str | None:
    """The canonical form of one spelling (plain Python, used inside the UDF)."""
    if raw is None:
        return None
    text = raw.lower().strip()
    text = unicodedata.normalize("NFKD", text)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    for old, new in aliases:
        text = text.replace(old, new)
    return text


def fold_accents_text(raw: str | None) -> str | None:
    """NFKD decomposition with combining marks removed (plain Python)."""
    if raw is None:
        return None
    decomposed = unicodedata.normalize("NFKD", raw)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _map_unique(values: pd.Series, fn) -> pd.Series:
    # Each Arrow batch holds few distinct spellings; convert each once.
    uniques = values.dropna().unique()
    lookup = {v: fn(v) for v in uniques}
    return values.map(lookup).astype(object).where(values.notna(), None)


@pandas_udf(T.StringType())
def _canonical_udf(values: pd.Series) -> pd.Series:
    return _map_unique(values, canonical_name)


@pandas_udf(T.StringType())
def _fold_accents_udf(values: pd.Series) -> pd.Series:
    return _map_unique(values, fold_accents_text)


def fold_accents(col: Column | str) -> Column:
    """NFKD, then drop combining marks. Python-side: use on reduced data."""
    return _fold_accents_udf(F.col(col) if isinstance(col, str) else col)


def normalize_name(col: Column | str, aliases: Iterable[tuple[str, str]] | None = None) -> Column:
    """Canonical province name. Python-side: use on reduced data.

    With the default aliases the whole rule runs in one UDF call; other alias
    lists are applied JVM-side after lower-casing, trimming and accent folding.
    """
    c = F.col(col) if isinstance(col, str) else col
    if aliases is None:
        return _canonical_udf(c)
    out = fold_accents(lower_trim(c))
    for old, new in aliases:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def canonical_province_map(frames: Sequence[DataFrame]) -> DataFrame:
    """Distinct raw spellings of one or more single-column frames, with canonical forms.

    The result has columns ``raw`` and ``canonical`` and one row per distinct
    non-null spelling. Its size is bounded by the vocabulary of spellings, not
    by the fact table, and it is built from a partial (map-side) distinct.
    """
    union = None
    for df in frames:
        part = df.select(F.col(df.columns[0]).alias("raw")).where(F.col("raw").isNotNull())
        union = part if union is None else union.unionByName(part)
    return union.distinct().select("raw", normalize_name("raw").alias("canonical"))


def with_canonical_province(
    df: DataFrame, raw_col: str = "province", out_col: str = "province", spellings: DataFrame | None = None
) -> DataFrame:
    """Replace (or add) ``out_col`` with the canonical form of ``raw_col``.

    The fact table is joined to the map of its distinct spellings (taken from
    ``spellings``, a one-column frame, when given - e.g. the raw column, so the
    map does not re-run ``df``'s plan); adaptive execution broadcasts the map
    when its measured size is small and falls back to a shuffled join (with
    skew splitting) when it is not.
    """
    source = spellings if spellings is not None else df.select(raw_col)
    mapping = canonical_province_map([source]).select(
        F.col("raw").alias("__raw"), F.col("canonical").alias("__canonical")
    )
    joined = df.join(mapping, df[raw_col] == mapping["__raw"], "left")
    cols = [F.col("__canonical").alias(out_col) if c == out_col else F.col(c) for c in df.columns]
    if out_col not in df.columns:
        cols.append(F.col("__canonical").alias(out_col))
    return joined.select(*cols)


# --- the same rules as DuckDB SQL, for exact cross-checks of the Spark plans ---

# Code points of the white space characters listed in WHITESPACE_CLASS.
_WHITESPACE_CODEPOINTS = (
    [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760]
    + list(range(8192, 8203))
    + [8232, 8233, 8239, 8287, 12288]
)
WHITESPACE_SQL = "||".join(f"chr({c})" for c in _WHITESPACE_CODEPOINTS)


def lower_trim_sql(col: str) -> str:
    """SQL of :func:`lower_trim` for DuckDB."""
    return f"lower(trim({col}, {WHITESPACE_SQL}))"


def canonical_name_sql(col: str) -> str:
    """SQL of the canonical province rule for DuckDB (accents via strip_accents)."""
    out = f"strip_accents({lower_trim_sql(col)})"
    for old, new in PROVINCE_ALIASES:
        out = f"replace({out}, '{old}', '{new}')"
    return out

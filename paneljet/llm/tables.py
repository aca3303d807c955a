"""Access to the corpus tables and helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.session import checkpoint_dir
from paneljet.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the stored rows, so an executor that is lost costs no more
    than the work since then.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fold(id_column: str, folds: int, held_out: int) -> Column:
    """True for rows whose id falls in the fold that is held out from training."""
    remainder = F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
    return F.coalesce(remainder == held_out, F.lit(False))


def text_bytes(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """The named columns and the text as UTF-8 bytes (null stays null)."""
    return docs.select(*keep, F.col("text").cast("binary").alias("text"))


def whole_components(vector: Column, scale: int, offset: int = 0) -> Column:
    """A vector's components ``x`` as ``floor(scale * x) + offset``; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")) + offset))

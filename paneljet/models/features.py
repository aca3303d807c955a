"""Feature sets and the training matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.functions.arith import finite_or_zero
from paneljet.operators.columns import select_features

# Full feature list in its defined order; same-month weather (the first three)
# is listed but absent from the feature table, so 11 columns remain.
FULL_SET = (
    "tp",
    "temperature_avg",
    "rh",
    "rota1_lag2",
    "rota2_lag1",
    "completion_rate",
    "rota_data_missing",
    "weather_data_missing",
    "tp_lag1",
    "tp_lag2",
    "temperature_avg_lag1",
    "temperature_avg_lag2",
    "rh_lag1",
    "rh_lag2",
)

# Weather-only list in its defined order.
WEATHER_ONLY_SET = (
    "tp_lag1",
    "tp_lag2",
    "temperature_avg_lag1",
    "temperature_avg_lag2",
    "rh_lag1",
    "rh_lag2",
    "weather_data_missing",
)

FEATURE_SETS = {"full": FULL_SET, "weather_only": WEATHER_ONLY_SET}
KEY = ("province", "year", "month")
LABEL = "vaccine_drop_flag"


def present_features(df: DataFrame, wanted: Sequence[str] = FULL_SET) -> list[str]:
    return select_features(df.columns, wanted)


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows that carry the label (calendar-only rows have none)."""
    return df.where(F.col(label).isNotNull())


def training_frame(
    df: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = KEY, extra: Sequence[str] = ()
) -> DataFrame:
    """Keys, ``label`` (double), zero-filled finite features and a ``features`` vector.

    Null, NaN and +/-infinity count as 0, because MLlib learners reject
    non-finite input.
    """
    cols = [finite_or_zero(c).alias(c) for c in features]
    base = labelled(df, label).select(*keys, *extra, F.col(label).cast("double").alias("label"), *cols)
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(base)


def feature_matrix(df: DataFrame, features: Sequence[str] | None = None, label: str = LABEL) -> DataFrame:
    """Labelled rows with the feature values as an array of doubles and an int label."""
    feats = list(features) if features is not None else present_features(df)
    return labelled(df, label).select(
        *KEY,
        F.array(*[finite_or_zero(c) for c in feats]).alias("features"),
        F.col(label).cast("int").alias("label"),
    )

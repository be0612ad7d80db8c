"""Checks and projections of sample rows against the feature specification.

A row is usable by a model when all its measurements are present and are
numbers (infinity is a number; NaN and null are not) and its grade is a whole
class between 0 and 99. Everything here is a per-row expression, so it runs
inside the scan's code-generated stage without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.spec import MAX_GRADE, MIN_GRADE, WINE, FeatureSpec


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def missing_feature(spec: FeatureSpec = WINE) -> Column:
    """Whether any measurement of the row is null."""
    return _any([F.col(c).isNull() for c in spec.features])


def nan_feature(spec: FeatureSpec = WINE) -> Column:
    """Whether any measurement of the row is NaN."""
    return _any([F.isnan(F.col(c).cast("double")) for c in spec.features])


def valid_label(spec: FeatureSpec = WINE) -> Column:
    """Whether the grade is present and a class between 0 and 99."""
    q = F.col(spec.label)
    return q.isNotNull() & q.between(MIN_GRADE, MAX_GRADE)


def rejection_reason(spec: FeatureSpec = WINE) -> Column:
    """Why a row cannot be used: the first failing check, or null for a usable row."""
    return (F.when(missing_feature(spec), F.lit("missing_feature"))
            .when(nan_feature(spec), F.lit("nan_feature"))
            .when(~valid_label(spec), F.lit("bad_label")))


def usable_condition(spec: FeatureSpec = WINE) -> Column:
    """Whether a model can learn from or score the row."""
    return rejection_reason(spec).isNull()


def usable(df: DataFrame, spec: FeatureSpec = WINE, role: str | None = None) -> DataFrame:
    """Rows a model can learn from or be scored on, optionally of one data role."""
    if role is not None:
        df = df.filter(F.col("data_role") == role)
    return df.filter(usable_condition(spec))


def validate(df: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """Unusable rows with the reason they were set aside."""
    return (df.withColumn("reason", rejection_reason(spec))
              .filter(F.col("reason").isNotNull())
              .select("sample_id", "measured_at", "data_role", "reason"))


def split_clean_and_quarantine(df: DataFrame, spec: FeatureSpec = WINE) -> tuple[DataFrame, DataFrame]:
    """Usable rows and rejected rows with their reason, as two frames over one scan."""
    tagged = df.withColumn("reason", rejection_reason(spec))
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def feature_array(spec: FeatureSpec = WINE) -> Column:
    """The measurements as an array of doubles in schema order; null if any is null or NaN."""
    values = F.array(*[F.col(c).cast("double") for c in spec.features])
    return F.when(missing_feature(spec) | nan_feature(spec), F.lit(None)).otherwise(values)


def assemble(df: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """One row per sample row, with its measurements packed into ``features``."""
    return df.select("sample_id", "measured_at", feature_array(spec).alias("features"))


def labeled(df: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """(label, features) examples from usable training rows."""
    rows = usable(df, spec, role="training")
    return rows.select(F.col(spec.label).cast("double").alias("label"),
                       feature_array(spec).alias("features"))

"""Data profiles of the measurements and grades.

Each profile reads the table once and computes all eleven columns together.
The measurements are stacked into (feature, value) rows inside the scan's
stage and grouped by feature: every task ships one small partial row per
feature, each aggregation buffer holds the state of one column, and the
generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.spec import WINE, FeatureSpec

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Size of the quantile sketch; ranks are off by less than a thousandth.
QUANTILE_SKETCH_SIZE = 8192

# Log2 of the distinct-count sketch's size: counts are exact while few, and within about 1% beyond.
DISTINCT_SKETCH_SIZE = 14

# Partial quantile sketches of a feature are merged in so many groups first.
MERGE_GROUPS = 32


def _every_feature(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``rows`` by feature, with nulls for the features that have none."""
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, spec.features))).alias("feature"))
    return names.join(rows, "feature", "left")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _finite_value(c: str) -> Column:
    x = F.col(c).cast("double")
    # -0.0 and 0.0 are one value.
    return F.when(_finite(x), F.when(x == 0, F.lit(0.0)).otherwise(x))


def label_distribution(samples: DataFrame, label: str = "quality") -> DataFrame:
    """Row count and within-role share per (data_role, grade), null grades included."""
    counts = samples.groupBy("data_role", label).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the aggregated table: at most roles x grades rows.
    per_role = F.sum("n_rows").over(Window.partitionBy("data_role"))
    return counts.select("data_role", F.col(label).cast("int").alias("quality"),
                         F.col("n_rows").cast("bigint").alias("n_rows"),
                         (F.col("n_rows") / per_role).alias("share"))


def feature_profile(samples: DataFrame, spec: FeatureSpec = WINE) -> DataFrame:
    """Per measurement: missing, NaN and infinite counts, and statistics of the finite values.

    Values are stacked into (feature, value) rows and grouped by feature, so
    each task keeps one small partial row per feature; one wide aggregate of
    77 functions would compile to far larger generated code.
    """
    values = samples.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in spec.features])))
    x = F.col("value")
    fin = F.when(_finite(x), x)
    found = values.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(x.isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.isnan(x)).cast("bigint").alias("n_nan"),
        F.count_if(F.abs(x) == F.lit(float("inf"))).cast("bigint").alias("n_infinite"),
        F.min(fin).alias("min_value"),
        F.max(fin).alias("max_value"),
        F.avg(fin).alias("mean_value"),
        F.stddev_samp(fin).alias("stddev_value"))
    return _every_feature(found, spec).fillna(0, ["n_rows", "n_null", "n_nan", "n_infinite"])


def feature_quantiles(samples: DataFrame, spec: FeatureSpec = WINE,
                      probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES,
                      size: int = QUANTILE_SKETCH_SIZE) -> DataFrame:
    """Approximate quantiles of the finite values of each measurement; null where it has none.

    The sketches of a feature are merged in two steps, so that no task receives
    one from every other task.
    """
    sketches = (_long_values(samples, spec).where(F.col("value").isNotNull())
                .groupBy("feature", (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
                .agg(F.expr(f"kll_sketch_agg_double(value, {size})").alias("sketch"))
                .groupBy("feature").agg(F.expr(f"kll_merge_agg_double(sketch, {size})").alias("sketch")))
    ranks = F.array(*[F.struct(F.lit(p).alias("probability"), F.expr(f"kll_sketch_get_quantile_double(sketch, {p}D)").alias("value"))
                      for p in probabilities])
    return _every_feature(sketches, spec).select("feature", F.inline(ranks))


def _long_values(samples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One (feature, value) row per measurement, with non-finite values as null."""
    return samples.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), _finite_value(c).alias("value"))
        for c in spec.features])))


def feature_distinct_counts(samples: DataFrame, spec: FeatureSpec = WINE,
                            size: int = DISTINCT_SKETCH_SIZE) -> DataFrame:
    """Distinct finite values per measurement, from one sketch each in one pass over the table."""
    counts = _long_values(samples, spec).groupBy("feature").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("value").cast("string"), size)).alias("n_distinct"))
    return _every_feature(counts, spec).select("feature", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))

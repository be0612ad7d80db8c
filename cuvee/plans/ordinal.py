"""A grade model that knows the order of the grades.

The plain forest treats grades as unrelated classes, so a wrong prediction may be
far off. Here one forest for each grade but the lowest tells whether a sample reaches
it, and the number of grades reached is the prediction's place on the scale.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cuvee.operators import forest
from cuvee.plans.quality import trained_model, usable_rows
from cuvee.session import scratch_path
from cuvee.spec import WINE


def fit(train: DataFrame, seed: int = forest.DEFAULT_SEED, **params) -> PipelineModel:
    """Fit one forest per grade on usable rows; the result assembles features, applies all forests and adds ``prediction``.

    A forest's first class is "reaches the grade", which also wins when both are equally likely.
    The rows are read, dealt and assembled once for all forests. Each is there twice, once per class, and a forest
    takes the copy with its own class, so its trees are those that ``forest.fit`` grows for that grade alone.
    """
    n_rows = forest.check_training_labels(train)
    # At most a hundred grades.
    grades = sorted(r[0] for r in train.select(F.col(WINE.label).cast("int")).distinct().collect())
    assembler, learner = forest.build_pipeline(seed=seed, **params).getStages()
    weights = [params[c] for c in ("weightCol",) if c in params]
    both = train.select(*[forest.clamp_infinite(F.col(c).cast("double")).alias(c) for c in WINE.features],
                        F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias(WINE.label), *weights,
                        F.col(WINE.label).alias("grade"))
    dealt_by = [*WINE.features, WINE.label, *weights]
    both = both.repartition(forest.training_partitions(n_rows), *dealt_by).sortWithinPartitions(*dealt_by)
    both = (assembler.transform(both).select(forest.FEATURES_COL, WINE.label, *weights, "grade")
            .persist(StorageLevel.MEMORY_AND_DISK))
    stages, misses = [], []
    try:
        for grade in grades[1:]:
            trees = learner.fit(both.where((F.col("grade") < grade) == (F.col(WINE.label) == 1)))
            misses.append(f"below_{grade}")
            trees.setPredictionCol(misses[-1]).setProbabilityCol(f"p_{grade}").setRawPredictionCol(f"raw_{grade}")
            stages += [trees] if stages else [assembler, trees]
    finally:
        both.unpersist()
    place = " - ".join([str(len(grades)), *[f"int({c})" for c in misses]])
    prediction = f"double(element_at(array({', '.join(map(str, grades))}), {place}))"
    return PipelineModel([*stages, SQLTransformer(statement=f"SELECT *, {prediction} AS prediction FROM __THIS__")])


def errors(scored: DataFrame) -> DataFrame:
    """How many predictions are right, how far off they are on average, and how many by two grades or more."""
    off = F.abs(F.col("prediction") - F.col(WINE.label))
    return scored.agg(F.count("*").alias("n_rows"), F.count_if(off == 0).alias("n_correct"), F.avg(off).alias("mean_error"),
                      F.count_if(off >= 2).alias("n_far"))


def train_ordinal_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the ordinal model, and compare it with the plain forest on usable validation rows."""
    path = forest.save(fit(usable_rows(spark, folder, "training")), scratch_path(spark, "ordinal-model"))
    rows = usable_rows(spark, folder, "validation").select(*WINE.features, WINE.label)
    models = {"forest": trained_model(spark, folder), "ordinal": forest.load(path)}
    plain, ordinal = (errors(model.transform(rows)).select(F.lit(name).alias("learner"), "*") for name, model in models.items())
    return plain.union(ordinal)

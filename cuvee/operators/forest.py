"""Training, applying, saving and inspecting the grade classifier.

The classifier is a ``pyspark.ml`` pipeline of a vector assembler and a
random forest (or one decision tree). Keeping the assembler inside the saved
pipeline binds features by column name, so a scoring job cannot feed the
measurements in another order or slip the grade in as a feature.

Training is distributed by Spark ML itself: executors compute split
statistics over their partitions and only those statistics reach the driver.
Applying a model is a per-row projection with no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from cuvee.session import broadcast_if_small
from cuvee.spec import WINE, FeatureSpec

DEFAULT_SEED = 42
# Training rows in one partition: at least so many while there are few partitions, and about so many in a large table.
SMALL_PARTITION, LARGE_PARTITION, FEW_PARTITIONS = 8_000, 2_000_000, 32

# The forest's settings: Spark's defaults for a classification forest, pinned here.
FOREST_PARAMS = dict(numTrees=20, maxDepth=5, maxBins=32, impurity="gini",
                     featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0,
                     minInstancesPerNode=1, minInfoGain=0.0)

# Beyond this depth each row's place in every tree is kept between levels: walking the trees anew takes longer than the rest.
SHALLOW = 5

# The single tree's settings: every feature at every split, every row once.
TREE_PARAMS = dict(maxDepth=5, maxBins=32, impurity="gini", minInstancesPerNode=1, minInfoGain=0.0)

FEATURES_COL = "features"


def build_pipeline(spec: FeatureSpec = WINE, learner: str = "forest",
                   seed: int = DEFAULT_SEED, **params) -> Pipeline:
    """Assembler plus classifier, to be fitted on raw measurement columns."""
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol=FEATURES_COL,
                                handleInvalid="error")
    if params.get("maxDepth", SHALLOW) > SHALLOW:
        params = {"cacheNodeIds": True, "checkpointInterval": -1, **params}
    if learner == "forest":
        clf = RandomForestClassifier(labelCol=spec.label, featuresCol=FEATURES_COL, seed=seed,
                                     **{**FOREST_PARAMS, **params})
    elif learner == "tree":
        clf = DecisionTreeClassifier(labelCol=spec.label, featuresCol=FEATURES_COL, seed=seed,
                                     **{**TREE_PARAMS, **params})
    else:
        raise ValueError(f"unknown learner {learner!r}; use 'forest' or 'tree'")
    return Pipeline(stages=[assembler, clf])


def check_training_labels(train: DataFrame, spec: FeatureSpec = WINE) -> int:
    """Fail unless there is at least one row and every label is a whole grade in 0..99; returns the number of rows."""
    lab = F.col(spec.label).cast("double")
    bad = lab.isNull() | F.isnan(lab) | (lab != F.floor(lab)) | (lab < 0) | (lab > 99)
    row = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("n_bad")).first()
    if row["n"] == 0:
        raise ValueError("cannot train on an empty table")
    if row["n_bad"] > 0:
        raise ValueError(f"{row['n_bad']} training rows have a label that is not a whole grade in 0..99")
    return row["n"]


def training_partitions(rows: int) -> int:
    """How many partitions the training rows are dealt into; it follows from their number alone.

    A small table is spread over a few dozen tasks. In a larger one each task keeps
    about the same number of rows, some 200 MB, so memory and cores don't limit its size.
    """
    return max(1, min(FEW_PARTITIONS, -(-rows // SMALL_PARTITION)), -(-rows // LARGE_PARTITION))


def clamp_infinite(x: F.Column) -> F.Column:
    """Replace +/-infinity by the largest finite double of the same sign.

    Spark ML refuses infinite feature values when training. A split threshold
    is always finite, so an infinite value and the largest finite double fall
    on the same side of every split: the trees learnt are the same, and
    applying a model to the raw infinite value routes it the same way.
    """
    big = 1.7976931348623157e308
    return (F.when(x == F.lit(float("inf")), F.lit(big))
            .when(x == F.lit(float("-inf")), F.lit(-big))
            .otherwise(x))


def fit(train: DataFrame, spec: FeatureSpec = WINE, learner: str = "forest",
        seed: int = DEFAULT_SEED, check_labels: bool = True, partitions: int | None = None,
        **params) -> PipelineModel:
    """Fit assembler and classifier on raw rows with the label column of ``spec``.

    The class index is the grade itself, so a forest has max(grade) + 1 classes.
    The projected training rows are persisted while the learner makes its
    passes over them; executors that are lost recompute their share from the
    source.

    The learner draws its samples per partition. Rows are therefore dealt by a
    hash of their values into partitions and sorted there, so the model depends on
    the rows, the seed and the parameters alone, not on how the input is stored or
    how many cores there are. The number of partitions follows from that of the rows;
    ``partitions`` sets another one, which may give slightly different trees.
    ``params`` go to the classifier; ``weightCol`` names a column of row weights.
    """
    rows = train.select(*[clamp_infinite(F.col(c).cast("double")).alias(c) for c in spec.features],
                        F.col(spec.label).cast("double").alias(spec.label),
                        *[params[c] for c in ("weightCol",) if c in params])
    n_rows = check_training_labels(rows, spec) if check_labels else rows.count() if partitions is None else 0
    rows = (rows.repartition(partitions or training_partitions(n_rows), *rows.columns).sortWithinPartitions(*rows.columns)
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return build_pipeline(spec, learner, seed, **params).fit(rows)
    finally:
        rows.unpersist()


def classifier(model: PipelineModel):
    """The fitted classifier stage of a pipeline."""
    return model.stages[-1]


def predict(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Class scores, probabilities and the predicted grade for every row.

    ``raw_scores`` and ``probability`` are arrays indexed by grade; the
    prediction is the largest probability, the lower grade on ties.
    """
    out = model.transform(df)
    cols = keep if keep is not None else [c for c in df.columns]
    return out.select(*cols,
                      vector_to_array("rawPrediction").alias("raw_scores"),
                      vector_to_array("probability").alias("probability"),
                      F.col("prediction"))


def save(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Write the fitted pipeline to ``path``; an existing path fails unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Read a saved pipeline, through ``session`` when given.

    A missing path raises Spark's own path error, never an empty model.
    """
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def describe_model(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row: tree count, deepest tree, feature count, class count and feature names."""
    clf = classifier(model)
    trees = clf.trees if hasattr(clf, "trees") else [clf]
    schema = T.StructType([
        T.StructField("n_trees", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
        T.StructField("n_features", T.IntegerType()), T.StructField("n_classes", T.IntegerType()),
        T.StructField("feature_names", T.ArrayType(T.StringType()))])
    row = (len(trees), max(t.depth for t in trees), clf.numFeatures, clf.numClasses,
           list(model.stages[0].getInputCols()))
    return spark.createDataFrame([row], schema)


def describe_trees(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree of the forest: depth, node count and leaf count."""
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in
                           ("tree_id", "depth", "n_nodes", "n_leaves")])
    rows = [(i, t.depth, t.numNodes, (t.numNodes + 1) // 2)
            for i, t in enumerate(classifier(model).trees)]
    return spark.createDataFrame(rows, schema)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Mean normalised Gini decrease per feature, ranked (ties by schema order)."""
    names = list(model.stages[0].getInputCols())
    imp = classifier(model).featureImportances.toArray()
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType()),
                           T.StructField("importance_rank", T.IntegerType())])
    return spark.createDataFrame([(n, float(imp[i]), rank[i]) for i, n in enumerate(names)], schema)


# --- Walking the stored trees as data -------------------------------------------------


def stored_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The classifier's tree nodes as saved: one row per (tree, node)."""
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/stages/1_*/data")
    if "treeID" not in nodes.columns:
        nodes = nodes.withColumn("treeID", F.lit(0))
    n = F.col("nodeData")
    stats = n["impurityStats"]
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    return nodes.select(
        F.col("treeID").cast("int").alias("tree_id"),
        n["id"].alias("node_id"),
        (n["leftChild"] < 0).alias("is_leaf"),
        n["leftChild"].alias("left_child"),
        n["rightChild"].alias("right_child"),
        n["split"]["featureIndex"].alias("feature_index"),
        F.try_element_at(n["split"]["leftCategoriesOrThreshold"], F.lit(1)).alias("threshold"),
        F.when(total != 0, F.transform(stats, lambda x: x / total))
         .otherwise(F.transform(stats, lambda x: F.lit(0.0))).alias("shares"))


def stored_max_depth(spark: SparkSession, model_path: str) -> int:
    """The classifier's maxDepth setting, read from its saved metadata."""
    meta = spark.read.json(f"{model_path.rstrip('/')}/stages/1_*/metadata").first()
    row = meta.asDict(recursive=True)
    for params in (row.get("paramMap") or {}, row.get("defaultParamMap") or {}):
        if params.get("maxDepth") is not None:
            return int(params["maxDepth"])
    raise ValueError(f"no maxDepth in the metadata of the model at {model_path}")


def walk_stored_trees(spark: SparkSession, model_path: str, rows: DataFrame,
                      key: list[str], features: str = FEATURES_COL) -> DataFrame:
    """Predict ``rows`` by walking the saved trees level by level.

    Each row fans out to one row per tree (a fixed fan-out of the tree count),
    then every level is one broadcast hash join against the node table, whose
    size is bounded by the model (trees x 2^(depth+1) nodes) and checked
    before broadcasting. The per-tree leaf shares are summed per row in tree
    order and the largest sum wins, the lower grade on ties.
    """
    nodes = stored_nodes(spark, model_path).cache()
    meta = nodes.agg(F.max("tree_id").alias("t"), F.count(F.lit(1)).alias("n")).first()
    n_trees, n_nodes = meta["t"] + 1, meta["n"]
    # A tree of n nodes is at most n - 1 levels deep.
    max_steps = n_nodes
    step_nodes = broadcast_if_small(nodes.select(
        "tree_id", "node_id", "is_leaf", "left_child", "right_child", "feature_index", "threshold"))

    state = rows.select(*key, features,
                        F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id"),
                        F.lit(0).alias("node_id"))
    depth = stored_max_depth(spark, model_path)
    for _ in range(min(depth, max_steps)):
        j = state.join(step_nodes, ["tree_id", "node_id"])
        value = F.try_element_at(F.col(features), F.col("feature_index") + 1)
        nxt = (F.when(F.col("is_leaf"), F.col("node_id"))
               .when(value <= F.col("threshold"), F.col("left_child"))
               .otherwise(F.col("right_child")))
        state = j.select(*key, features, "tree_id", nxt.alias("node_id"))

    leaves = broadcast_if_small(nodes.select("tree_id", "node_id", "shares"))
    reached = state.join(leaves, ["tree_id", "node_id"])
    per_row = reached.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("tree_id", "shares"))).alias("votes"))
    zeros = F.array_repeat(F.lit(0.0), F.size(F.col("votes")[0]["shares"]))
    summed = per_row.select(*key, F.aggregate(
        "votes", zeros,
        lambda acc, v: F.zip_with(acc, v["shares"], lambda a, b: a + b)).alias("total"))
    return summed.select(*key, argmax_lowest(F.col("total")).alias("prediction"))


def argmax_lowest(scores) -> F.Column:
    """Index of the largest element of an array of doubles, the lowest index on ties, as a double."""
    best = F.aggregate(
        F.sequence(F.lit(0), F.size(scores) - 1),
        F.struct(F.lit(float("-inf")).alias("v"), F.lit(-1).alias("i")),
        lambda acc, i: F.when(F.element_at(scores, i + 1) > acc["v"],
                              F.struct(F.element_at(scores, i + 1).alias("v"), i.alias("i")))
                        .otherwise(acc))
    return best["i"].cast("double")

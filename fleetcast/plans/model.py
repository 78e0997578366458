"""Training, saving and applying the decision tree.

The saved model is one ``PipelineModel``: feature assembler, feature indexer (categorical features
renumbered, unseen categories kept), the tree, and a label decoder that turns the tree's class
index back into the original label. Scoring therefore needs no label column and always answers in
the label's own meaning (1 = maintenance), even when positives are the majority class.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import FEATURES
from fleetcast.functions.columns import SPLIT_SALT, TRAIN_BUCKETS, is_bad_number, key_bucket
from fleetcast.operators.metrics import confusion_aggs, evaluation

# Features with at most this many distinct values are treated as categorical.
MAX_CATEGORIES = 4
LABEL = "maintenance"
PREDICTION = "prediction"


def has_bad_feature(features: list[str] = FEATURES) -> F.Column:
    cond = F.lit(False)
    for c in features:
        cond = cond | is_bad_number(c)
    return cond


def bad_feature_names(features: list[str] = FEATURES) -> F.Column:
    """Comma-separated names of the NULL or NaN features, in feature order."""
    return F.concat_ws(",", *[F.when(is_bad_number(c), F.lit(c)) for c in features])


def invalid_feature_rows(matrix: DataFrame) -> DataFrame:
    """Matrix rows the model cannot use, with the names of the bad features."""
    return matrix.where(has_bad_feature()).withColumn("bad_features", bad_feature_names())


def usable_rows(matrix: DataFrame) -> DataFrame:
    return matrix.where(~has_bad_feature())


def key_hash_split(matrix: DataFrame, salt: int = SPLIT_SALT,
                   train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """Adds ``bucket`` (0-99, from the key's MD5) and ``split`` (train or test)."""
    bucket = key_bucket("aircraftid", "timeid", salt)
    return matrix.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, "train").otherwise("test"))


def random_split(matrix: DataFrame, seed: int = SPLIT_SALT, train_share: float = 0.7) -> DataFrame:
    """Adds ``split``: each row goes to train with probability ``train_share``, independently.

    The draw is a hash of the seed and the whole row, so the split does not depend on the order or
    partitioning of the rows; equal rows fall on the same side.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *matrix.columns), 11) / F.lit(float(1 << 53))
    return matrix.withColumn("split", F.when(draw < train_share, "train").otherwise("test"))


def label_index(matrix: DataFrame, label: str = LABEL) -> DataFrame:
    """Label values numbered by falling frequency, ties by the value's text, as the model does."""
    counts = matrix.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    # One row per distinct label value: the window below spans a handful of rows.
    order = Window.orderBy(F.col("rows").desc(), F.col(label).cast("string"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


def feature_categories(matrix: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Categorical features (at most ``max_categories`` values) and each value's category number.

    Matches the feature indexer: 0.0 gets category 0 when present, the other values follow in
    ascending order. A first pass estimates each feature's distinct count with a sketch; only
    features far below a generous margin get the exact distinct step, so a continuous feature
    with millions of values is never de-duplicated.
    """
    rows = usable_rows(matrix)
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in FEATURES])).alias("fv")).select("fv.feature", "fv.value")
    candidates = (long.groupBy("feature")
                  .agg(F.approx_count_distinct("value", 0.01).alias("approx"))
                  .where(F.col("approx") <= 100 * max_categories).select("feature"))
    values = long.join(candidates, "feature", "left_semi").distinct()
    small = (values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") <= max_categories).select("feature"))
    # At most ``max_categories`` values per feature reach this window.
    order = Window.partitionBy("feature").orderBy((F.col("value") != 0).cast("int"), "value")
    return (values.join(small, "feature", "left_semi")
            .withColumn("category", (F.row_number().over(order) - 1).cast("int")))


def matrix_feature_profile(matrix: DataFrame) -> DataFrame:
    """Per feature and label: rows, missing values, and mean, spread and range of the others."""
    long = matrix.select(
        LABEL,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v"))
                            for c in FEATURES])).alias("fv"),
    ).select("fv.feature", LABEL, "fv.v")
    ok = ~is_bad_number("v")
    good = F.when(ok, F.col("v"))
    return long.groupBy("feature", LABEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~ok).cast("bigint").alias("missing"),
        F.avg(good).alias("mean"),
        F.stddev_samp(good).alias("stddev"),
        F.min(good).alias("min"),
        F.max(good).alias("max"),
    )


def fit_model(matrix: DataFrame, train: DataFrame, **tree_params) -> PipelineModel:
    """Fit the indexers on all usable rows and the tree on the training rows.

    The indexers see every row, so a category present only in
    test rows is still known. The tree uses Spark's defaults (gini, depth 5, 32 bins, one row per
    leaf, no minimum gain) unless ``tree_params`` say otherwise.
    """
    return fit_models(matrix, train, [tree_params])[0]


def fit_models(
    matrix: DataFrame,
    train: DataFrame,
    trees: list[dict],
    max_categories: int = MAX_CATEGORIES,
    seed: int = SPLIT_SALT,
    features: list[str] = FEATURES,
) -> list[PipelineModel]:
    """As :func:`fit_model`, one model for each of ``trees``; the rows are indexed only once."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    labels = StringIndexer(inputCol=LABEL, outputCol="label_index",
                           stringOrderType="frequencyDesc").fit(matrix)
    assembled = assembler.transform(matrix)
    indexer = VectorIndexer(inputCol="features", outputCol="indexed_features",
                            maxCategories=max_categories, handleInvalid="keep").fit(assembled)
    prepared = labels.transform(indexer.transform(assembler.transform(train)))
    prepared = prepared.select("indexed_features", "label_index").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = [DecisionTreeClassifier(
            featuresCol="indexed_features", labelCol="label_index",
            predictionCol="predicted_index", rawPredictionCol="raw_scores",
            probabilityCol="class_probability", seed=seed, **params,
        ).fit(prepared) for params in trees]
    finally:
        prepared.unpersist()
    decoder = IndexToString(inputCol="predicted_index", outputCol="predicted_label",
                            labels=labels.labels)
    return [PipelineModel(stages=[assembler, indexer, tree, decoder]) for tree in fitted]


def constant_model(label: int) -> PipelineModel:
    """A model that answers ``label`` for every row; it is saved, loaded and applied like a tree."""
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, '{label}' AS predicted_label FROM __THIS__")])


def fit_alone(train: DataFrame, trees: list[dict], features: list[str] = FEATURES) -> list[PipelineModel]:
    """One model for each of ``trees``, learned from ``train`` alone.

    A tree needs two different labels. Where all rows of ``train`` have the same, it is predicted.
    """
    labels = [r[0] for r in train.select(LABEL).distinct().collect()]
    if len(labels) == 1:
        return [constant_model(labels[0])] * len(trees)
    return fit_models(train, train, trees, features=features)


def fit_predictors(train: DataFrame, trees: list[dict],
                   features: list[str] = FEATURES) -> list[Callable[[DataFrame], DataFrame]]:
    """Functions that add ``prediction``, one for each model of :func:`fit_alone`."""
    return [partial(predict, model) for model in fit_alone(train, trees, features)]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction``: the decoded label (0.0 or 1.0); no label column is needed."""
    out = model.transform(rows)
    return out.drop("features", "indexed_features", "raw_scores", "class_probability",
                    "predicted_index").withColumn(
        PREDICTION, F.col("predicted_label").cast("double")).drop("predicted_label")


def with_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``risk``: the tree's probability of label 1, rounded to six decimals."""
    labels = model.stages[-1].getLabels()
    chance = vector_to_array("class_probability")[labels.index("1")] if "1" in labels else F.lit(0.0)
    return model.transform(rows).select(*rows.columns, F.round(chance, 6).alias("risk"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the whole model, replacing the previous one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def train_and_evaluate(matrix: DataFrame, model_path: str, split=None,
                       **tree_params) -> DataFrame:
    """Train on the key-hash training rows, save the model and evaluate it on the test rows.

    ``split`` adds the ``split`` column (train or test); by default the key-hash split, so results
    do not depend on partitioning. Rows with a NULL or NaN feature are skipped and counted. The
    model is saved before the metrics
    are computed, so it is written even when a metric is NULL. Returns one row of counts and
    metrics; the counts compare the decoded prediction with the original label. Without training rows
    there is no model, no prediction and no metric.
    """
    split = (split or key_hash_split)(matrix)
    # Kept while the model is fitted: the indexers and the tree each read the rows again.
    usable = usable_rows(split).persist(StorageLevel.MEMORY_AND_DISK)
    train = usable.where(F.col("split") == "train")
    rows = split.withColumn(PREDICTION, F.lit(None).cast("double"))
    try:
        can_learn = not train.isEmpty()
        if can_learn:
            save_model(fit_model(usable, train, **tree_params), model_path)
    finally:
        usable.unpersist()
    if can_learn:
        is_test = (F.col("split") == "test") & ~has_bad_feature()
        rows = predict(load_model(model_path), split.where(is_test)).unionByName(rows.where(~is_test))
    rows = rows.withColumn("_test", F.col("split") == "test")
    bad = has_bad_feature()
    counts = rows.agg(
        F.count_if((F.col("split") == "train") & ~bad).cast("bigint").alias("n_train"),
        F.count_if(F.col("_test") & ~bad).cast("bigint").alias("n_test"),
        F.count_if(bad).cast("bigint").alias("n_skipped"),
        *confusion_aggs(PREDICTION, LABEL),
    )
    return evaluation(counts)


def tree_rules(spark, model_path: str) -> DataFrame:
    """The saved tree's nodes as rows, in the features' and labels' own terms.

    Reads the node table that Spark ML stores with the tree and decodes it with the model's own
    small lookups: feature index to name, renumbered category to original value, class index to
    label. ``threshold`` is set for continuous splits (left when the value is at most it),
    ``left_values`` for categorical ones, and both are NULL on leaves.
    """
    model = load_model(model_path)
    assembler, indexer, _, decoder = model.stages
    names = F.array(*[F.lit(c) for c in assembler.getInputCols()])
    labels = F.array(*[F.lit(v) for v in decoder.getLabels()])
    # Per categorical feature: category number -> original value (at most MAX_CATEGORIES each).
    pairs = []
    for feature, mapping in indexer.categoryMaps.items():
        inner = []
        for value, category in mapping.items():
            inner += [F.lit(int(category)), F.lit(float(value))]
        pairs += [F.lit(int(feature)), F.create_map(*inner)]
    categories = F.create_map(*pairs) if pairs else None
    nodes = spark.read.parquet(f"{model_path}/stages/2_*/data")
    split = F.col("split")
    is_leaf = F.col("leftChild") < 0
    continuous = ~is_leaf & (split["numCategories"] < 0)
    categorical = ~is_leaf & (split["numCategories"] >= 0)
    if categories is not None:
        left = F.transform(split["leftCategoriesOrThreshold"],
                           lambda c: F.element_at(F.element_at(categories, split["featureIndex"]),
                                                  c.cast("int")))
        left_values = F.when(categorical, F.array_join(F.transform(left, lambda v: v.cast(
            "string")), ","))
    else:
        left_values = F.lit(None).cast("string")
    return nodes.select(
        F.col("id").alias("node"),
        F.when(~is_leaf, F.element_at(names, split["featureIndex"] + 1)).alias("feature"),
        F.when(continuous, F.lit("continuous")).when(categorical, F.lit("categorical"))
        .otherwise(F.lit("leaf")).alias("split_kind"),
        F.when(continuous, split["leftCategoriesOrThreshold"][0]).alias("threshold"),
        left_values.alias("left_values"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_node"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_node"),
        F.col("rawCount").alias("rows"),
        F.element_at(labels, F.col("prediction").cast("int") + 1).cast("double")
        .alias("prediction"),
        "impurity",
        F.when(~is_leaf, F.col("gain")).alias("gain"),
    )

"""Repeat-buyer classifiers on the pair features, with Spark ML.

Features are packed by preset, with counts missing for an empty history read as 0,
unknown age as 0 and unknown gender as 2. The hold-out split hashes the pair key
with a seed, so it is the same whatever the partitioning and all rows of one pair
land on the same side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.sources.schemas import COUNT_FEATURES

# Feature presets, in vector order.
PRESETS = {
    "core": ["logs", "items", "categories", "purchase"],
    "behavior": ["logs", "items", "categories", "browse", "clicks", "purchase", "favorite"],
    "all": ["age_range", "gender", "logs", "items", "categories", "browse", "clicks", "carts", "purchase", "favorite"],
}

DEFAULT_SEED = 42
NUM_TREES = 250
# Beyond this number of training rows, a forest draws equal ones together.
FOREST_ROWS = 100_000

_FILL = {name: 0 for name in COUNT_FEATURES} | {"age_range": codes.UNKNOWN_AGE, "gender": codes.UNKNOWN_GENDER}


def preset_columns(preset: str) -> list[str]:
    return list(PRESETS[preset])


def fill_feature_nulls(df: DataFrame, columns) -> DataFrame:
    """Missing counts become 0, missing age 0 and missing gender 2."""
    return df.fillna({c: _FILL[c] for c in columns})


def feature_array(df: DataFrame, preset: str = "core", keep=("user_id", "merchant_id", "label")) -> DataFrame:
    """The preset's columns as an ``array<double>`` next to the ``keep`` columns."""
    cols = preset_columns(preset)
    filled = fill_feature_nulls(df, cols)
    return filled.select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def assembler(preset: str = "core") -> VectorAssembler:
    return VectorAssembler(inputCols=preset_columns(preset), outputCol="features")


def assemble_features(df: DataFrame, preset: str = "core") -> DataFrame:
    """Adds a ``features`` vector of the preset's columns (nulls filled first)."""
    return assembler(preset).transform(fill_feature_nulls(df, preset_columns(preset)))


def split_fraction(seed: int = DEFAULT_SEED):
    """A number in [0, 1) from a seeded hash of the pair key."""
    h = F.xxhash64(F.lit(seed), F.col("user_id"), F.col("merchant_id"))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def with_split(df: DataFrame, train_weight: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split``: 'train' for about ``train_weight`` of the pairs, else 'valid'.

    A pair's side depends only on its key and the seed. When the hash leaves one
    side empty (possible only for a handful of pairs), the pair with the largest
    (or smallest) hash moves across, so two or more distinct pairs always give two
    non-empty sides. The check is one aggregation returning four numbers.
    """
    frac = split_fraction(seed)
    stats = df.agg(
        F.min(frac).alias("lo"), F.max(frac).alias("hi"),
        F.count_if(frac < F.lit(train_weight)).alias("n_train"),
        F.count_if(frac >= F.lit(train_weight)).alias("n_valid"),
    ).first()
    is_train = frac < F.lit(train_weight)
    if stats["lo"] is not None and stats["lo"] < stats["hi"]:
        if stats["n_valid"] == 0:
            is_train = frac < F.lit(stats["hi"])
        elif stats["n_train"] == 0:
            is_train = frac <= F.lit(stats["lo"])
    return df.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("valid")))


def split_train_valid(df: DataFrame, train_weight: float = 0.8, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    marked = with_split(df, train_weight, seed)
    return (
        marked.where(F.col("split") == "train").drop("split"),
        marked.where(F.col("split") == "valid").drop("split"),
    )


def random_forest(num_trees: int = NUM_TREES, seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    """A seeded forest; depth 5, 32 bins and gini impurity are Spark's defaults.

    More memory for node statistics lets each pass over the data grow more nodes of
    the 250 trees at once, and cached node ids spare re-routing rows every level.
    """
    return RandomForestClassifier(
        numTrees=num_trees, seed=seed, labelCol="label", featuresCol="features",
        maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
    )


def logistic_regression() -> LogisticRegression:
    """Binary logistic regression, no regularisation, at most 100 iterations, with intercept."""
    return LogisticRegression(maxIter=100, regParam=0.0, fitIntercept=True, labelCol="label", featuresCol="features")


def naive_bayes() -> NaiveBayes:
    """Multinomial naive Bayes with additive smoothing 1."""
    return NaiveBayes(modelType="multinomial", smoothing=1.0, labelCol="label", featuresCol="features")


CLASSIFIERS = {
    "forest": random_forest,
    "logistic": logistic_regression,
    "bayes": naive_bayes,
}


def spread(df: DataFrame) -> DataFrame:
    """Hash-partitions rows by pair over at least the cluster's default parallelism.

    Iterative learners pass over their input many times; a training table read
    back from a few files would otherwise keep most cores idle on every pass.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, "user_id", "merchant_id")


def equal_rows_together(train: DataFrame, preset: str = "core") -> DataFrame:
    """The training rows of a forest; very many are put together where label and features are equal.

    A forest keeps two numbers per row and tree, so its memory and time grow with the rows, but
    history counts have few different values. Each row of the result stands for an equal share
    of the rows like it, about total / ``FOREST_ROWS``, and ``weight`` says for how many. So
    every row still counts, and the trees draw from about ``FOREST_ROWS`` such shares.
    """
    if "weight" in train.columns:
        return train
    total = train.count()
    if total <= FOREST_ROWS:
        return train
    columns = ["label", *preset_columns(preset)]
    counts = fill_feature_nulls(train, preset_columns(preset)).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    shares = F.ceil(F.col("n") * FOREST_ROWS / total)
    rows = counts.select(*columns, (F.col("n") / shares).alias("weight"), F.explode(F.sequence(F.lit(1).cast("long"), shares)).alias("share"))
    # The same rows in the same places make the same forest.
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism, *columns, "share").sortWithinPartitions(*columns, "share").drop("share")


def fit(train: DataFrame, classifier, preset: str = "core") -> PipelineModel:
    """Fits ``[fill, assemble, classifier]`` on the training rows (label cast to double)."""
    if isinstance(classifier, RandomForestClassifier):
        train = equal_rows_together(train, preset)
        if "weight" in train.columns:
            classifier = classifier.copy({classifier.weightCol: "weight"})
    data = fill_feature_nulls(spread(train), preset_columns(preset)).withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=[assembler(preset), classifier]).fit(data)


def score_pairs(model: PipelineModel, df: DataFrame, preset: str = "core") -> DataFrame:
    """Applies a fitted pipeline, keeping every input column, and adds ``prob``.

    ``prob`` is element 1 of the probability vector (the positive class) and
    ``prediction`` the predicted class as an int.
    """
    scored = model.transform(fill_feature_nulls(df, preset_columns(preset)))
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        *[F.col(c) for c in df.columns],
        probs.getItem(0).alias("prob_0"),
        probs.getItem(1).alias("prob"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def score_lines(model: PipelineModel, features: DataFrame, preset: str = "core") -> DataFrame:
    """One score per template line, whatever the number of profile rows of its user.

    A user with conflicting profile rows has several feature rows per line; their
    class probabilities are averaged (they are equal unless the preset uses the
    profile), and the predicted class is the more probable one.
    """
    scored = score_pairs(model, features, preset)
    per_line = scored.groupBy("line_no", "user_id", "merchant_id").agg(
        F.avg("prob_0").alias("prob_0"), F.avg("prob").alias("prob")
    )
    return per_line.withColumn("prediction", (F.col("prob") > F.col("prob_0")).cast("int"))


def score_validation(model: PipelineModel, features: DataFrame, rows: DataFrame, preset: str = "core") -> DataFrame:
    """One score per validation row of the labelled pairs (repeated rows kept).

    Feature rows are scored, averaged per pair, and joined back to the labelled
    rows, so a pair's repeated rows get equal probabilities. The join shuffles both
    sides: a job that compares many models would send the rows to the driver for each one.
    """
    scored = score_pairs(model, features, preset)
    per_pair = scored.groupBy("user_id", "merchant_id").agg(F.avg("prob_0").alias("prob_0"), F.avg("prob").alias("prob"))
    return rows.select("user_id", "merchant_id", "label").join(per_pair.hint("merge"), ["user_id", "merchant_id"], "left").select(
        "user_id", "merchant_id", "label", "prob",
        (F.col("prob") > F.col("prob_0")).cast("int").alias("prediction"),
    )


# Logistic scores are kept this far inside (0, 1), so a saturated sigmoid never reads as certain.
PROBABILITY_MARGIN = 1e-15


def strictly_inside_unit(column: str = "prob"):
    """Clamps a probability into [margin, 1 - margin], keeping its order."""
    return F.least(F.greatest(F.col(column), F.lit(PROBABILITY_MARGIN)), F.lit(1.0 - PROBABILITY_MARGIN))


def export_scores(scored: DataFrame, keys, classes=(1,)) -> DataFrame:
    """Keys plus one probability column ``prob_<c>`` per requested class, as plain doubles."""
    probs = vector_to_array(F.col("probability"))
    return scored.select(*keys, *[probs.getItem(c).alias(f"prob_{c}") for c in classes])


def feature_importances(model: PipelineModel, preset: str = "core") -> list[tuple[int, str, float]]:
    """(position, feature, importance) of a fitted forest, positions from 1."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return [(i + 1, name, float(v)) for i, (name, v) in enumerate(zip(preset_columns(preset), values))]


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: validation rows and the share whose predicted class equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )

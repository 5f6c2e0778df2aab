"""The gender of users whose profile does not tell it, from the categories they act in."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes

# Users are dealt over this many models; each is fitted on the users of the others.
FOLDS = 4
# Categories are told apart by a hash of this many values.
CATEGORY_SLOTS = 1 << 14
# From nearly the overall shares to nearly free weights; users held back decide which suits the log.
REGULARISATIONS = (1.0, 0.1, 0.01)


def known_genders(info: DataFrame) -> DataFrame:
    """Users whose profiles name one gender; those with both or neither are left out."""
    genders = info.where(codes.is_known_gender()).groupBy("user_id").agg(F.min("gender").alias("known_gender"), F.max("gender").alias("_other"))
    return genders.where("known_gender = _other").drop("_other")


def user_categories(log: DataFrame) -> DataFrame:
    """Every user of the log with the distinct categories they act in, as text."""
    return log.groupBy("user_id").agg(F.collect_set(F.col("cat_id").cast("string")).alias("categories"))


def _learner(regularisation: float) -> LogisticRegression:
    return LogisticRegression(labelCol="known_gender", regParam=regularisation, maxIter=50)


def _with_probability(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("prob", F.get(vector_to_array("probability"), F.lit(1)))


def _fitted(known: DataFrame, held_back: int) -> LogisticRegressionModel:
    """A model of all ``known`` users, as free as suits the fold of them that is held back at first."""

    def loss(regularisation: float) -> float:
        model = _learner(regularisation).fit(known.where(F.col("fold") != held_back))
        hit = F.when(F.col("known_gender") == 1, F.col("prob")).otherwise(1 - F.col("prob"))
        return -(_with_probability(model, known.where(F.col("fold") == held_back)).agg(F.avg(F.log(F.greatest(hit, F.lit(1e-9))))).first()[0])

    tested = known.where(F.col("fold") == held_back).count() and known.where(F.col("fold") != held_back).count()
    return _learner(min(REGULARISATIONS, key=loss) if tested else REGULARISATIONS[0]).fit(known)


def predicted_genders(users: DataFrame) -> DataFrame:
    """``users(user_id, categories, known_gender)`` with ``prob``, the probability of gender 1, and ``predicted_gender``.

    A user is always scored by a model fitted without them. Where all its users have one gender,
    that gender is certain; where it has none, both are equally likely. If no gender is known at
    all, both columns are null.
    """
    fold = F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).cast("int")
    hashed = HashingTF(numFeatures=CATEGORY_SLOTS, binary=True, inputCol="categories", outputCol="features")
    rows = hashed.transform(users.withColumn("fold", fold)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = rows.groupBy("fold").agg(F.count("known_gender").alias("known"), F.sum("known_gender").alias("ones")).collect()
    parts = []
    for number in range(FOLDS):
        known = sum(c.known for c in counts if c.fold != number)
        ones = sum(c.ones or 0 for c in counts if c.fold != number)
        own = rows.where(F.col("fold") == number)
        if 0 < ones < known:
            known_others = rows.where((F.col("fold") != number) & F.col("known_gender").isNotNull())
            own = _with_probability(_fitted(known_others, (number + 1) % FOLDS), own)
        else:
            own = own.withColumn("prob", F.lit(ones / known if known else 0.5))
        parts.append(own.select("user_id", "known_gender", "prob"))
    rows.unpersist()
    scored = reduce(DataFrame.unionByName, parts)
    if not any(c.known for c in counts):
        scored = scored.withColumn("prob", F.lit(None).cast("double"))
    return scored.withColumn("predicted_gender", (F.col("prob") > 0.5).cast("int"))

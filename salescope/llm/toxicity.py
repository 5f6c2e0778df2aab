"""Toxicity scores from a sparse linear model over hashed words.

Logistic regression by FTRL-proximal: every feature has its own learning rate, and the L1
penalty leaves most weights at exactly zero, so the model is a short list of weights that
every task can hold. Features are the words of a text, pairs of neighbours and pairs with
one word between them, each hashed to a slot and counted once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, saved
from salescope.llm.words import PUNCTUATION, mix, word_hashes

SLOTS = 1 << 20
# The model is fitted on at most this many labelled texts, chosen by a hash of their id.
MAX_EXAMPLES = 16_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 1.0
# Log-odds before anything is learned: toxic texts are rare.
PRIOR = -3.0
TOXIC_FROM = 0.3


def text_features(text: str) -> np.ndarray:
    """The distinct slots of the words, neighbour pairs and skip pairs of a text."""
    words = word_hashes(text.encode(), PUNCTUATION)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    skips = words[:-2] * np.uint64(5) + words[2:]
    return np.unique(mix(np.concatenate([words, pairs, skips])) % np.uint64(SLOTS)).astype(np.int32)


def ftrl_weights(examples: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Weights per slot, and of the constant feature at the end, after ``EPOCHS`` passes."""
    gradients = np.zeros(SLOTS + 1)
    squares = np.zeros(SLOTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradients[at]
        rate = (BETA + np.sqrt(squares[at])) / ALPHA + L2
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / rate, 0.0)

    for _ in range(EPOCHS):
        for label, slots in examples:
            at = np.append(slots, SLOTS)
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(PRIOR + now.sum(), -35, 35))) - label
            before = squares[at]
            squares[at] = before + error * error
            gradients[at] += error - (np.sqrt(squares[at]) - np.sqrt(before)) / ALPHA * now
    return weights(slice(None))


def fit_weights(examples: DataFrame) -> DataFrame:
    """``(slot, weight)`` other than zero from ``examples(order, label, text)``.

    The rows are bounded by the caller. Their features are computed in parallel; one task
    then learns from them in the given order.
    """

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: text_features(text).tobytes())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            slots = (np.frombuffer(data, np.int32) for data in batch.column(2).to_pylist())
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), slots)
        rows.sort(key=lambda row: row[0])
        weights = ftrl_weights([row[1:] for row in rows])
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(used, pa.int32()), "weight": pa.array(weights[used])})

    rows = examples.select("order", "label", features("text").alias("features"))
    return rows.repartition(1).mapInArrow(learn, "slot int, weight double")


def _scorer(spark: SparkSession, weights: DataFrame) -> Callable[[Column], Column]:
    fitted = np.zeros(SLOTS + 1, np.float32)
    for row in weights.toLocalIterator():
        fitted[row.slot] = row.weight
    model = spark.sparkContext.broadcast(fitted)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = model.value
        sums = [PRIOR + float(values[SLOTS]) + float(values[text_features(text)].sum()) for text in texts.fillna("")]
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))), texts.index)

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the model: a quarter, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id, held_out, score, predicted``.

    ``labels(doc_id, toxic)`` teaches the model, but for held-out documents and rows with a
    null; of repeated ids one row counts. A null or empty text gets the score of a text
    without features. Without usable labels all texts get the prior, which predicts 0. A row
    without an id is scored and is not held out.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")).dropna()
    chosen = (
        usable.where(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("order", F.xxhash64("doc_id"))
        .orderBy("order", "doc_id")
        .limit(MAX_EXAMPLES)
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # At most MAX_EXAMPLES ids are sent to the tasks.
    examples = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    score = _scorer(documents.sparkSession, saved(fit_weights(examples), "toxicity-weights"))
    return texts.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document of the corpus."""
    return toxicity_scores(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))

"""Finds passages of benchmark items in training texts, edited copies included.

Word n-grams of an item are its seeds. Where a text holds a seed, the words around it are
aligned with the item (Smith-Waterman over words), so replaced, added and dropped words lower
the score but do not hide the copy.

Seeds are rare: an n-gram that many texts hold by chance is none. What counts as chance are
only places where no other n-gram of the item stands nearby, so copies never make their own
words common, however many there are. Texts never move: each task holds the seeds of one
block of items, whose size is bounded, and there is one pass over the texts for each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, saved
from salescope.llm.words import ngram_hashes, utf8_texts, word_hashes

SEED_WORDS = 3
# Least alignment score of a copy; an exact copy of the whole item has 1.
MIN_SCORE = 0.5
BLOCK_BYTES = 4 << 20
# An n-gram that stands alone in more than this share of the texts is a common phrase.
COMMON_SHARE = 0.001
# Each item keeps at least this many seeds, its rarest ones.
LEAST_SEEDS = 8
MATCH, MISMATCH, GAP = 2, -1, 1

_COPIES = "array<struct<item_id: bigint, score: double>>"


@dataclass
class SeedIndex:
    """Items as word hashes, and their seeds sorted by hash: each with its item, its place there, and how many are equal."""

    items: list[tuple[int | None, np.ndarray]]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    same: np.ndarray
    # Half the length of each item, in words; the words of all items, and where those of each start.
    step: np.ndarray
    words: np.ndarray
    ends: np.ndarray


def align(windows: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Best local alignment of each row of words with the item, over that of an exact copy."""
    offsets = GAP * np.arange(windows.shape[1] + 1)
    scores = np.zeros((len(windows), windows.shape[1] + 1))
    best = np.zeros(len(windows))
    for word in item:
        above = scores - GAP
        np.maximum(above, 0, out=above)
        above[:, 1:] = np.maximum(above[:, 1:], scores[:, :-1] + np.where(windows == word, MATCH, MISMATCH))
        # A run of skipped text words costs one gap each: a running maximum carries it along.
        scores = np.maximum.accumulate(above + offsets, axis=1) - offsets
        np.maximum(best, scores.max(axis=1), out=best)
    return best / (MATCH * len(item))


def _hits(words: np.ndarray, index: SeedIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each seed found in the words: its number in the index, its place, and the step at which its copy starts.

    Seeds of one copy agree on where it starts but for added and dropped words, so starts are
    taken in steps of half an item.
    """
    grams = ngram_hashes(words, SEED_WORDS)
    first = np.searchsorted(index.hashes, grams, "left")
    at = np.flatnonzero(index.hashes[np.minimum(first, len(index.hashes) - 1)] == grams) if len(index.hashes) else first[:0]
    count = index.same[first[at]]
    before = np.cumsum(count) - count
    seeds = np.repeat(first[at] - before, count) + np.arange(count.sum())
    places = np.repeat(at, count)
    return seeds, places, (places - index.place[seeds]) // index.step[index.item[seeds]]


def lone_grams(words: np.ndarray, index: SeedIndex) -> np.ndarray:
    """The distinct n-grams that stand in the words without any further words of their items nearby."""
    seeds, places, starts = _hits(words, index)
    if not len(seeds):
        return index.hashes[:0]
    order = np.lexsort((starts, index.item[seeds]))
    item, start, place = index.item[seeds][order], starts[order], places[order]
    # Seeds of one item whose copies start within a step of each other belong together. If they
    # reach over more words than overlapping n-grams of one phrase do, they are a copy's.
    first = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (start[1:] - start[:-1] > 1)))
    reach = np.maximum.reduceat(place, first) - np.minimum.reduceat(place, first)
    copied = np.repeat(reach >= 2 * SEED_WORDS, np.diff(np.append(first, len(place))))
    grams = index.hashes[seeds][order]
    return np.setdiff1d(grams[~copied], grams[copied])


def _worth_aligning(words: np.ndarray, index: SeedIndex, number: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which windows hold enough of their item's words: no score exceeds the share of those words.

    A window is given by the number of its item and the place in the text where it begins.
    """
    order = np.argsort(words, kind="stable")
    own, first = np.unique(words[order], return_index=True)
    size = len(words) + 1
    # Every word of the text as one number that orders it by word, then by place.
    keys = np.repeat(np.arange(len(own)), np.diff(np.append(first, len(words)))) * size + order
    length = index.ends[number + 1] - index.ends[number]
    before = np.cumsum(length) - length
    wanted = index.words[np.arange(length.sum()) + np.repeat(index.ends[number] - before, length)]
    word = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
    start = np.repeat(np.clip(begin, 0, len(words)), length)
    stop = np.repeat(np.clip(begin + length + 3 * index.step[number], 0, len(words)), length)
    following = np.append(keys, len(own) * size)[np.searchsorted(keys, word * size + start)]
    held = (own[word] == wanted) & (following < word * size + stop)
    return np.add.reduceat(held.astype(np.int64), before) >= MIN_SCORE * length


def find_copies(words: np.ndarray, index: SeedIndex) -> list[tuple[int | None, float]]:
    """``(item id, score)`` of each item of which the words hold a copy."""
    seeds, _, starts = _hits(words, index)
    if not len(seeds):
        return []
    places = np.unique(np.stack([index.item[seeds], starts]), axis=1)
    places = places[:, _worth_aligning(words, index, places[0], (places[1] - 1) * index.step[places[0]])]
    numbers, edges = np.unique(places[0], return_index=True)
    found = []
    for number, own in zip(numbers.tolist(), np.split(places[1], edges[1:])):
        item_id, item = index.items[number]
        step = int(index.step[number])
        width = len(item) + 3 * step
        begins = (own - 1) * step
        # Windows reach beyond the text at its ends; no word has hash 0 there.
        padded = np.concatenate([np.zeros(step, np.uint64), words, np.zeros(width + step, np.uint64)])
        best = 0.0
        for some in np.array_split(begins, math.ceil(len(begins) / 256)):
            windows = padded[np.clip(some[:, None] + step + np.arange(width)[None, :], 0, len(padded) - 1)]
            best = max(best, float(align(windows, item).max()))
        if best >= MIN_SCORE:
            found.append((item_id, best))
    return sorted(found, key=lambda match: (match[0] is None, match[0] or 0, match[1]))


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    count = (items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        hashed = [(row.item_id, word_hashes(row.text.encode())) for row in rows]
        own = sorted((i for i in hashed if len(i[1]) >= SEED_WORDS), key=lambda i: (i[0] is None, i[0] or 0))
        if own:
            yield own


def seed_index(items: list[tuple[int | None, np.ndarray]], lone: dict[int, int] | None = None, common: float = 0) -> SeedIndex:
    """The seeds of the items: all their n-grams, but for those that stand alone in more than ``common`` texts.

    ``lone`` says in how many texts each n-gram stands alone. Of every item, the
    ``LEAST_SEEDS`` n-grams with the lowest numbers stay.
    """
    grams = [ngram_hashes(words, SEED_WORDS) for _, words in items]
    hashes = np.concatenate(grams)
    numbers = np.repeat(np.arange(len(grams)), [len(own) for own in grams])
    places = np.concatenate([np.arange(len(own)) for own in grams])
    if lone:
        counts = np.array([lone.get(gram, 0) for gram in hashes.astype(np.int64).tolist()])
        order = np.lexsort((counts, numbers))
        rank = np.empty(len(order), np.int64)
        rank[order] = places
        kept = (counts <= common) | (rank < LEAST_SEEDS)
        hashes, numbers, places = hashes[kept], numbers[kept], places[kept]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = np.searchsorted(hashes, hashes, "right") - np.searchsorted(hashes, hashes, "left")
    step = np.array([max(1, len(words) // 2) for _, words in items])
    words = np.concatenate([words for _, words in items])
    ends = np.cumsum([0, *(len(own) for _, own in items)])
    return SeedIndex(items, hashes, numbers[order], places[order], same, step, words, ends)


def _rare_seeds(documents: DataFrame, items: list[tuple[int | None, np.ndarray]], text: str) -> SeedIndex:
    """The seeds of one block of items, after a pass over the texts that counts their n-grams."""
    every = documents.sparkSession.sparkContext.broadcast(seed_index(items))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = every.value
        texts, counts = 0, np.zeros(len(index.hashes), np.int64)
        for batch in batches:
            for data in utf8_texts(batch.column(0)):
                texts += 1
                counts[np.searchsorted(index.hashes, lone_grams(word_hashes(data), index))] += 1
        found = np.flatnonzero(counts)
        # The number of texts stands in a row without an n-gram.
        grams = pa.array([None, *index.hashes[found].astype(np.int64).tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([grams, pa.array([texts, *counts[found].tolist()], pa.int64())], names=["gram", "texts"])

    counted = documents.select(F.col(text).cast("string")).mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    counted = saved(counted, "lone-ngrams")
    common = COMMON_SHARE * (counted.where("gram is null").agg(F.sum("texts")).first()[0] or 0)
    # No more rows than the block has n-grams.
    return seed_index(items, {row.gram: row.texts for row in counted.where(F.col("gram").isNotNull() & (F.col("texts") > common)).collect()}, common)


def _finder(index: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(_COPIES)
    def find(texts: pd.Series) -> pd.Series:
        rows = [find_copies(word_hashes(text.encode()), index.value) for text in texts.fillna("")]
        return pd.Series([[{"item_id": i, "score": s} for i, s in row] for row in rows], texts.index, object)

    return find


def benchmark_copies(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> Iterator[Column]:
    """For each block of ``benchmark(item_id, text)``, a column of ``documents``: the items its text copies, with scores.

    Each column is for a pass of its own, so that no task holds two blocks. Null and empty
    texts copy nothing; items of fewer than ``SEED_WORDS`` words are never found; repeated
    items count once.
    """
    for items in _item_blocks(benchmark):
        index = documents.sparkSession.sparkContext.broadcast(_rare_seeds(documents, items, text))
        yield _finder(index)(F.col(text).cast("string"))


def uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that copy no benchmark item, unchanged."""
    clean = None
    for copies in benchmark_copies(documents, benchmark):
        # A further block searches only what the blocks before it have left.
        clean = (documents if clean is None else saved(clean, "clean-documents")).where(F.size(copies) == 0)
    return documents if clean is None else clean


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score`` for every benchmark passage that a row of ``documents`` copies."""
    found = [documents.select("doc_id", F.inline(copies)) for copies in benchmark_copies(documents, benchmark)]
    none = documents.select("doc_id", F.inline(F.array().cast(_COPIES))).limit(0)
    return reduce(DataFrame.unionAll, found) if found else none


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages in all documents of the corpus."""
    return leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))

"""The language of texts that may switch between languages, word by word.

A linear-chain conditional random field labels the words. What speaks for a language at a
word are its beginning and end, its letter sequences, and the lexicons of common words that
list it; learned transitions say how often a text changes from one language to another.
Forward-backward gives the probability of every language at every word. A text has the
language of most of its words.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, saved
from salescope.llm.words import mix

# The model is fitted on at most this many documents of each language, chosen by a hash of
# their id, and on at most so many words of each, in passages from all over the text.
EXAMPLES_PER_LANGUAGE = 600
WORDS_PER_EXAMPLE = 500
# A word belongs to the lexicon of each language in which it occurs this often.
LEXICON_COUNT = 4
SLOTS = 1 << 17
# Long texts are labelled in chains of this many words.
CHAIN_WORDS = 64
EPOCHS, BATCH_CHAINS, RATE = 2, 64, 0.5
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_BATCH_CHARACTERS = 2_000_000


def text_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class Features:
    """The features of some words: those of word ``k`` start at ``starts[k]``; ``hashes`` name the words."""

    slots: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


def word_features(words: list[str]) -> Features:
    """Letter pairs and triples, and the first and last two and three letters, hashed to slots."""
    letters = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), "<u4").astype(np.uint64)
    edge = letters == 10
    owner = np.cumsum(edge) - 1
    places = np.arange(len(letters)) - np.flatnonzero(edge)[owner]
    hashes = np.add.reduceat(mix(letters | places.astype(np.uint64) << np.uint64(32))[:-1], np.flatnonzero(edge)[:-1])
    slots, owners = [], []
    for size in (2, 3, 4):
        grams = sum(letters[k : len(letters) - size + 1 + k] << np.uint64(21 * k) for k in range(min(size, 3)))
        if size == 4:
            grams = mix(grams) ^ letters[3:]
        # Words begin and end with a line feed; sequences of four count only at these ends.
        inner = ~np.logical_or.reduce([edge[k : len(edge) - size + 1 + k] for k in range(1, size - 1)]) if size > 2 else ~(edge[:-1] & edge[1:])
        ends = edge[: len(edge) - size + 1] | edge[size - 1 :]
        at = np.flatnonzero(inner & ends if size == 4 else inner)
        slots.append(mix(grams[at] + np.uint64(size)) % np.uint64(SLOTS))
        # A sequence that starts with a word's last letter and the line feed after it is that word's.
        owners.append(owner[at])
    order = np.argsort(np.concatenate(owners), kind="stable")
    starts = np.searchsorted(np.concatenate(owners)[order], np.arange(len(words) + 1))
    return Features(np.concatenate(slots)[order].astype(np.int64), starts, hashes)


@dataclass
class LanguageModel:
    """Weights per slot, of being in each lexicon, and of each change; and the lexicons by word hash."""

    languages: list[str]
    weights: np.ndarray
    listed: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray
    member: np.ndarray

    def in_lexicons(self, hashes: np.ndarray) -> np.ndarray:
        """For each word and language whether the language's lexicon has the word."""
        if not len(self.lexicon):
            return np.zeros((len(hashes), len(self.languages)))
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return self.member[at] * (self.lexicon[at] == hashes)[:, None]

    def scores(self, features: Features) -> np.ndarray:
        """What speaks for each language at each word."""
        if not len(features.hashes):
            return np.zeros((0, len(self.languages)))
        sums = np.add.reduceat(self.weights[features.slots], features.starts[:-1])
        return sums / np.sqrt(np.diff(features.starts))[:, None] + self.in_lexicons(features.hashes) @ self.listed


def forward_backward(scores: np.ndarray, inside: np.ndarray, moves: np.ndarray, changes: np.ndarray | None = None) -> np.ndarray:
    """The probability of every label at every place of chains that are labelled in step.

    ``scores`` has a row per chain, place and label; ``inside`` says which places a chain has,
    from its first on. The expected number of each change is added to ``changes``, if given.
    """
    local, kernel = np.exp(scores - scores.max(axis=-1, keepdims=True)), np.exp(moves)
    chances = np.empty_like(local)
    state = local[:, 0] / local[:, 0].sum(axis=-1, keepdims=True)
    chances[:, 0] = state
    for place in range(1, local.shape[1]):
        new = state @ kernel * local[:, place]
        state = np.where(inside[:, place, None], new / new.sum(axis=-1, keepdims=True), state)
        chances[:, place] = state
    after = np.ones_like(state)
    for place in range(local.shape[1] - 2, -1, -1):
        here, onward = inside[:, place + 1, None], local[:, place + 1] * after
        if changes is not None:
            both = chances[:, place, :, None] * kernel * onward[:, None, :] * here[:, :, None]
            changes += (both / np.maximum(both.sum(axis=(1, 2), keepdims=True), 1e-300)).sum(axis=0)
        new = onward @ kernel.T
        after = np.where(here, new / new.sum(axis=-1, keepdims=True), after)
        chances[:, place] *= after
        chances[:, place] /= chances[:, place].sum(axis=-1, keepdims=True)
    return chances


def _passages(words: list[str], draw: np.random.Generator) -> list[list[str]]:
    """Passages of 4 to 40 words, spread over the text, with at most ``WORDS_PER_EXAMPLE`` words together."""
    cuts = np.cumsum(draw.integers(4, 41, len(words) // 4 + 1))
    passages = [words[start:end] for start, end in zip([0, *cuts.tolist()], cuts.tolist()) if start < len(words)]
    size, kept = 0, []
    for k in draw.permutation(len(passages)).tolist():
        if size < WORDS_PER_EXAMPLE:
            kept.append(passages[k])
            size += len(passages[k])
    return kept


def fit(examples: list[tuple[str, str]], seed: int = 5) -> LanguageModel:
    """Learns from ``(language, text)``.

    Half of the texts give the lexicons, so that the weights, learned from the others, meet
    words that no lexicon has. Passages of different languages are joined to texts that
    switch between them, from which the changes are learned.
    """
    draw = np.random.default_rng(seed)
    languages = sorted({language for language, _ in examples})
    halves: list[list[tuple[int, list[str]]]] = [[], []]
    turn = dict.fromkeys(languages, 0)
    for language, text in examples:
        turn[language] += 1
        halves[turn[language] % 2] += [(languages.index(language), p) for p in _passages(text_words(text), draw)]
    numbers: dict[str, int] = {}

    def joined(passages: list[tuple[int, list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        words = [numbers.setdefault(word, len(numbers)) for _, passage in passages for word in passage]
        return np.array(words, np.int64), np.repeat([label for label, _ in passages], [len(p) for _, p in passages]).astype(np.int64)

    listed, listed_labels = joined(halves[0])
    learned, labels = joined([halves[1][k] for k in draw.permutation(len(halves[1]))])
    n, size = len(languages), len(numbers)
    model = LanguageModel(languages, np.zeros((SLOTS, n)), np.zeros((n, n)), np.zeros((n, n)), np.zeros(0, np.uint64), np.zeros((0, n), bool))
    if not size:
        return model
    features = word_features(list(numbers))
    counts = np.bincount(listed * n + listed_labels, minlength=size * n).reshape(size, n)
    common = np.flatnonzero((counts >= LEXICON_COUNT).any(axis=1))
    common = common[np.argsort(features.hashes[common])]
    model.lexicon, model.member = features.hashes[common], counts[common] >= LEXICON_COUNT

    parts = [(model.weights, np.full((SLOTS, n), 1e-6)), (model.listed, np.full((n, n), 1e-6)), (model.moves, np.full((n, n), 1e-6))]
    chains = [slice(start, start + CHAIN_WORDS) for start in range(0, len(learned), CHAIN_WORDS)]
    for _ in range(EPOCHS):
        order = draw.permutation(len(chains))
        for start in range(0, len(order), BATCH_CHAINS):
            some = [chains[k] for k in order[start : start + BATCH_CHAINS].tolist()]
            lengths = np.array([len(learned[part]) for part in some])
            inside = np.arange(CHAIN_WORDS) < lengths[:, None]
            words, gold = (np.concatenate([values[part] for part in some]) for values in (learned, labels))
            own, at = np.unique(words, return_inverse=True)
            sizes = np.diff(features.starts)[own]
            before = np.cumsum(sizes) - sizes
            slots = features.slots[np.arange(sizes.sum()) + np.repeat(features.starts[own] - before, sizes)]
            batch = Features(slots, np.append(before, sizes.sum()), features.hashes[own])
            scores = np.zeros((*inside.shape, n))
            scores[inside] = model.scores(batch)[at]
            changes = np.zeros((n, n))
            errors = forward_backward(scores, inside, model.moves, changes)[inside]
            errors[np.arange(len(gold)), gold] -= 1
            follows = np.setdiff1d(np.arange(len(gold)), np.cumsum(lengths) - 1)
            changes -= np.bincount(gold[follows] * n + gold[follows + 1], minlength=n * n).reshape(n, n)
            by_word = np.stack([np.bincount(at, errors[:, k], len(own)) for k in range(n)], axis=1)
            spread = np.repeat(by_word / np.sqrt(sizes)[:, None], sizes, axis=0)
            by_slot = np.stack([np.bincount(slots, spread[:, k], SLOTS) for k in range(n)], axis=1)
            for (weights, squares), gradient in zip(parts, (by_slot, model.in_lexicons(batch.hashes).T @ by_word, changes)):
                gradient = gradient / len(gold)
                squares += gradient * gradient
                weights -= RATE * gradient / np.sqrt(squares)
    return model


def label_texts(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of every word, the number of its likeliest language, and the probability of each."""
    words = [text_words(text) for text in texts]
    numbers = {word: number for number, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    at = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
    counts = np.array([len(own) for own in words])
    owner, n = np.repeat(np.arange(len(texts)), counts), len(model.languages)
    if not len(at) or not n:
        return owner[:0], owner[:0], np.zeros((0, n))
    # Every text is cut into chains; a word's chain and its place there give its row.
    place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    parts = -(-counts // CHAIN_WORDS)
    row = (np.cumsum(parts) - parts)[owner] + place // CHAIN_WORDS
    inside = np.zeros((int(parts.sum()), CHAIN_WORDS), bool)
    inside[row, place % CHAIN_WORDS] = True
    scores = np.zeros((*inside.shape, n))
    scores[inside] = model.scores(word_features(list(numbers)))[at]
    chances = forward_backward(scores, inside, model.moves)[inside]
    return owner, chances.argmax(axis=1), chances


def _written(model: LanguageModel) -> bytes:
    file = io.BytesIO()
    np.savez(file, **(vars(model) | {"languages": np.array(model.languages, object).astype("U")}))
    return file.getvalue()


@lru_cache(maxsize=1)
def _read(data: bytes) -> LanguageModel:
    parts = np.load(io.BytesIO(data))
    return LanguageModel(**{name: parts[name].tolist() if name == "languages" else parts[name] for name in parts.files})


def fit_on(examples: DataFrame) -> bytes:
    """The model learned from the bounded ``examples(order, lang, text)``, in one task, in the given order."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        yield pa.RecordBatch.from_pydict({"model": [_written(fit([row[1:] for row in sorted(rows)]))]})

    rows = examples.select("order", "lang", "text").repartition(1)
    # Spark runs no task at all where it knows that there are no rows.
    learned = saved(rows.mapInArrow(learn, "model binary"), "language-model").first()
    return bytes(learned.model) if learned else _written(fit([]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the model: a third, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id, held_out, lang_pred, score, runs``.

    The model learns from the texts and languages of the documents that are not held out, but
    for rows with a null. ``score`` is the mean probability of ``lang_pred`` over all words.
    ``runs`` are the languages that follow each other in the text, each with its number of
    words. A null text and one without letters are ``und`` with score 0 and no runs, and so
    are all texts if there is nothing to learn from. Repeated rows stay repeated.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    order = F.xxhash64("doc_id")
    first = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (
        texts.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", "doc_id", order.alias("order"))
        .withColumn("number", F.row_number().over(first))
        .where(F.col("number") <= EXAMPLES_PER_LANGUAGE)
        .select("lang", "doc_id", "order")
        .distinct()
    )
    # Bounded: some hundred ids for each language.
    examples = texts.where("text is not null").join(F.broadcast(saved(chosen, "language-examples")), ["lang", "doc_id"])
    shared = documents.sparkSession.sparkContext.broadcast(fit_on(examples))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _read(shared.value)
        for batch in batches:
            sizes = np.cumsum([len(text or "") for text in batch.column(1).to_pylist()])
            for part in np.unique(sizes // _BATCH_CHARACTERS).tolist():
                rows = np.flatnonzero(sizes // _BATCH_CHARACTERS == part)
                some = batch.slice(int(rows[0]), len(rows))
                yield _labelled(model, some.column(0), some.column(1).to_pylist())

    labelled = texts.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double, runs array<struct<lang: string, words: bigint>>")
    return labelled.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score", "runs")


def _labelled(model: LanguageModel, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    owner, labels, chances = label_texts(model, texts)
    counts = np.bincount(owner, minlength=len(texts))
    sums = np.stack([np.bincount(owner, chances[:, k], len(texts)) for k in range(len(model.languages))] or [np.zeros(len(texts))], axis=1)
    best = sums.argmax(axis=1)
    names = np.array([*model.languages, UNDETERMINED], object)
    starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1]))[: len(owner)])
    runs = pa.StructArray.from_arrays(
        [pa.array(names[labels[starts]], pa.string()), pa.array(np.diff(np.append(starts, len(owner))), pa.int64())], names=["lang", "words"]
    )
    offsets = np.searchsorted(owner[starts], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            ids, pa.array(names[np.where(counts > 0, best, len(names) - 1)], pa.string()),
            pa.array(np.clip(sums[np.arange(len(texts)), best] / np.maximum(counts, 1), 0, 1)), pa.ListArray.from_arrays(pa.array(offsets), runs),
        ],
        names=["doc_id", "lang_pred", "score", "runs"],
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of the corpus."""
    return document_languages(corpus_table(spark, data_dir, "documents")).drop("runs")
